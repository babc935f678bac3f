"""Products seen together, effects of price changes, reformulated searches, and forecasts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmarts.operators.ordered import with_lower_count, with_next
from docmarts.operators.pairs import pair_counts
from docmarts.plans import marts, prices, profiles, recommendations, references, refresh, search
from docmarts.plans.common import staged_rows
from docmarts.plans.events import events
from docmarts.plans.forecasts import churn_risk, forecast, stay_away_risk, support_volume_forecast
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (recommendations.products_viewed_together, recommendations.PRODUCTS_VIEWED_TOGETHER_SQL),
    (prices.price_change_impact, prices.PRICE_CHANGE_IMPACT_SQL),
    (search.search_reformulations, search.SEARCH_REFORMULATIONS_SQL),
    (search.search_result_ranking, search.SEARCH_RESULT_RANKING_SQL),
    (references.broken_references, references.BROKEN_REFERENCES_SQL),
    (refresh.refresh_product_mart, marts.PRODUCT_MART_SQL),
    (profiles.customer_value_scores, profiles.CUSTOMER_VALUE_SCORES_SQL)])
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), duck_for(folder), sql)


def test_actions_count_for_the_latest_query_only(spark):
    at = lambda minute, micros=0: dt.datetime(2025, 3, 1, 10) + dt.timedelta(minutes=minute, microseconds=micros)
    # Made up: user 1 asks twice at once and then without a term, user 2 asks at the end of a half hour, user 3 has no time.
    queries = spark.createDataFrame([(1, at(0), 1, "old"), (1, at(0), 2, "shoe"), (1, at(10), 3, None), (2, at(29, 999_999), 4, "shoe"),
                                     (3, None, 5, "shoe"), (None, at(0), 6, "shoe")],
                                    "user_id long, query_time timestamp_ntz, query_id long, term string")
    actions = spark.createDataFrame([(1, at(0), 70), (1, at(9), 71), (1, at(10), 72), (1, at(-1), 73), (2, at(59, 999_999), 71),
                                     (2, at(60), 74), (2, at(31), 71), (3, at(1), 75), (None, at(1), 76), (2, None, 77)],
                                    "user_id long, event_time timestamp_ntz, product_id long")
    got = search.rank_results(actions, queries).collect()
    assert {(r.term, r["rank"], r.product_id, r.users) for r in got} == {("shoe", 1, 71, 2), ("shoe", 2, 70, 1)}
    assert search.rank_results(actions, queries.limit(0)).count() == 0 == search.rank_results(actions.limit(0), queries).count()


@pytest.mark.parametrize("piece", [1, 3, 500])
def test_pairs_of_groups_cut_into_pieces(spark, piece):
    rng = random.Random(1)
    groups = {g: set(rng.choices(range(30), k=rng.choice([1, 2, 25]))) for g in range(20)}
    want = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "session long, product long")
    got = pair_counts(rows, "session", "product", piece).collect()
    assert {(r["item"], r.other): r.together for r in got} == want and len(got) == len(want)


def test_next_row_across_buckets(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(3), rng.randrange(60), i) for i in range(90)]
    table = spark.createDataFrame(rows, "key long, time long, id long")
    got = with_next(table, "key", ["time", "id"], [], F.floor(F.col("time") / 7))
    for r in got.collect():
        later = [x[1:] for x in rows if x[0] == r.key and x[1:] > (r.time, r.id)]
        assert (tuple(r.next) if r.next else None) == min(later, default=None)


def test_lower_values_over_many_ranges(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aab"), rng.randrange(25)) for _ in range(200)]
    got = with_lower_count(spark.createDataFrame(rows, "kind string, size long"), "kind", "size", "lower").collect()
    assert len(got) == 200 and all(r.lower == sum(k == r.kind and v < r["size"] for k, v in rows) for r in got)


def test_forecast_beats_the_last_week_and_reads_nothing_later(spark, sf_dir):
    start = dt.date(2025, 12, 1)
    rows = support_volume_forecast(spark, sf_dir).toPandas()
    tickets = staged_rows(spark, sf_dir, "support_tickets").where("created_at is not null") \
        .select(F.lower(F.trim("issue_type")).alias("issue"), F.to_date("created_at").alias("day")).toPandas()
    assert len(rows) == 28 * tickets[tickets.day < start].issue.nunique() and rows.expected_tickets.min() >= 0
    number = tickets.groupby(["issue", "day"]).size()
    actual = np.array([number.get((i, d), 0) for i, d in zip(rows.issue, rows.day)])
    last = np.array([number.get((i, start - dt.timedelta(days=7 - (d - start).days % 7)), 0) for i, d in zip(rows.issue, rows.day)])
    assert ((rows.expected_tickets - actual) ** 2).sum() < ((last - actual) ** 2).sum()

    daily = spark.createDataFrame([("a", start - dt.timedelta(days=n), 1 + n % 7) for n in range(1, 120)] +
                                  [("b", start - dt.timedelta(days=3), 2)], "series string, day date, number long")
    later = spark.createDataFrame([("a", start, 900), ("c", start, 5)], "series string, day date, number long")
    got = forecast(daily.union(later), start)
    assert rows_of(got) == rows_of(forecast(daily, start)) and got.count() == 56
    for r in got.where("series = 'a'").collect():
        assert abs(r.expected - (1 + (start - r.day).days % 7)) < 1e-9
    assert forecast(later, start).count() == 0


def test_risk_ranks_users_and_reads_nothing_later(spark):
    folder, moment = data_dir("0.1"), dt.date(2025, 11, 1)
    rows = churn_risk(spark, folder).toPandas().set_index("user_id").churn_risk
    seen = events(spark, folder).where("event_time >= '2025-11-01'").select("user_id").distinct().toPandas().user_id
    back = rows.index.isin(seen)
    away, returned = rows[~back].to_numpy(), rows[back].to_numpy()
    assert (away[:, None] > returned).mean() + (away[:, None] == returned).mean() / 2 > 0.58
    assert rows.between(0, 1).all() and abs(rows.mean() - (~back).mean()) < 0.1

    day = lambda n: moment - dt.timedelta(days=n)
    rng = random.Random(3)
    # Made up: even users come every few days, odd ones once in a long time.
    days = spark.createDataFrame(sorted({(u, day(rng.randrange(1, 300))) for u in range(60) for _ in range(1 if u % 2 else 40)}),
                                 "user_id long, day date")
    later = spark.createDataFrame([(0, moment), (99, day(-5))], "user_id long, day date")
    risk = {r.user_id: r.churn_risk for r in stay_away_risk(days.union(later), moment).collect()}
    assert risk == {r.user_id: r.churn_risk for r in stay_away_risk(days, moment).collect()} and len(risk) == 60
    assert max(risk[u] for u in range(0, 60, 2)) < min(risk[u] for u in range(1, 60, 2))
    assert [r.churn_risk for r in stay_away_risk(days.where("day > '2025-10-20'"), moment).collect()][:1] == [0.5]
    assert stay_away_risk(later, moment).count() == 0
