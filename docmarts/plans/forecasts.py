"""Looks ahead: expected support tickets, and users who are about to stay away.

Both are made at a point in time and read nothing later.  They learn from the
same question asked at earlier points, whose answers are known by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.functions.text import normalize_label
from docmarts.plans.common import staged_rows
from docmarts.plans.events import events
from docmarts.session import saved

#: How much a week counts beside the one after it; 0 repeats the last week, 1 takes the mean of all.
DECAYS = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def weekly_pattern(daily: DataFrame, start: dt.date, days: int, decays: tuple[float, ...]) -> DataFrame:
    """Expected numbers for ``days`` from ``start`` on, for each series and decay.

    ``daily`` has series, day and number, without rows for days of 0.  Each
    weekday is the mean of the same weekdays before ``start``, back to the
    first day of the series, a week counting ``decay`` times the one after it.
    """
    history = daily.where(F.col("day") < F.lit(start)).select(
        "series", "day", "number", F.pmod(F.datediff("day", F.lit(start)), F.lit(7)).alias("weekday"),
        F.floor((F.datediff(F.lit(start), "day") - 1) / 7).alias("age"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    grid = history.groupBy("series").agg(F.min("day").alias("first")) \
        .withColumn("decay", F.explode(F.array(*map(F.lit, decays)))).withColumn("ahead", ahead) \
        .withColumn("weekday", F.col("ahead") % 7)
    weeks = F.greatest(F.lit(1), F.floor((F.datediff(F.lit(start), "first") + F.col("weekday")) / 7))
    whole = F.when(F.col("decay") == 1, weeks).otherwise((1 - F.pow("decay", weeks)) / (1 - F.col("decay")))
    sums = history.withColumn("decay", F.explode(F.array(*map(F.lit, decays)))) \
        .groupBy("series", "weekday", "decay").agg(F.sum(F.col("number") * F.pow("decay", F.col("age"))).alias("sum"))
    return grid.join(sums, ["series", "weekday", "decay"], "left").select(
        "series", "decay", F.date_add(F.lit(start), F.col("ahead")).alias("day"), (F.coalesce("sum", F.lit(0.0)) / whole).alias("expected"))


def forecast(daily: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """Expected number per series and day from ``start`` on: series, day, expected.

    The decay is the one that would have forecast the ``days`` before ``start``
    best, so the result can fall back on repeating the last week.
    """
    past = start - dt.timedelta(days=days)
    actual = daily.where(F.col("day") < F.lit(start)).select("series", "day", "number")
    error = F.col("expected") - F.coalesce("number", F.lit(0))
    best = weekly_pattern(daily, past, days, DECAYS).join(actual, ["series", "day"], "left") \
        .groupBy("decay").agg(F.sum(error * error).alias("error")).orderBy("error", F.desc("decay")).first()
    return weekly_pattern(daily, start, days, (best.decay if best else 1.0,)).drop("decay")


def support_volume_forecast(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """New support tickets to expect of each issue type on each day of the four weeks from ``start`` on."""
    tickets = staged_rows(spark, source_dir, "support_tickets").where(F.col("created_at").isNotNull())
    daily = tickets.groupBy(normalize_label("issue_type").alias("series"), F.to_date("created_at").alias("day")) \
        .agg(F.count("*").alias("number"))
    return forecast(saved(daily, "daily-tickets"), start) \
        .select("day", F.col("series").alias("issue"), F.col("expected").alias("expected_tickets"))


FEATURES = ["pace", "idle"]


def habits(days: DataFrame, moments: list[dt.date], away: int, since: dt.date) -> DataFrame:
    """What was known of each user at each moment, and whether they then stayed away for ``away`` days.

    ``days`` has user_id and the distinct days on which a user was active, from
    ``since`` on.  Known are the ``pace``, active days in the time recorded so
    far, and how long the user has been ``idle``, both as logarithms.
    """
    at = days.withColumn("moment", F.explode(F.array(*map(F.lit, moments)).cast("array<date>"))) \
        .withColumn("ago", F.datediff("moment", "day")).where(F.col("ago") > -away)
    return at.groupBy("user_id", "moment").agg(
        F.ln(F.count_if(F.col("ago") > 0) / F.datediff("moment", F.lit(since))).alias("pace"),
        F.ln(F.min(F.when(F.col("ago") > 0, F.col("ago")))).alias("idle"),
        (F.count_if(F.col("ago") <= 0) == 0).cast("double").alias("stayed_away")).where("idle is not null")


def stay_away_risk(days: DataFrame, moment: dt.date, away: int = 61) -> DataFrame:
    """The probability that a user active before ``moment`` is not seen for ``away`` days: user_id, churn_risk.

    A logistic regression learns from three earlier moments whose outcome was
    known at ``moment``.  If none of them has both kinds of users, everybody
    gets the share who stayed away, or one half where nothing is known.
    """
    days = saved(days.where(F.col("day") < F.lit(moment)), "active-days")
    since = days.agg(F.min("day")).first()[0] or moment
    earlier = [moment - dt.timedelta(days=away + n) for n in (0, 30, 60)]
    train = saved(habits(days, [m for m in earlier if m > since], away, since), "habits")
    now = habits(days, [moment], 0, since)
    share = train.agg(F.avg("stayed_away")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("user_id", F.lit(0.5 if share is None else share).alias("churn_risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="stayed_away", regParam=0.001)]).fit(train)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("churn_risk"))


def churn_risk(spark: SparkSession, source_dir: str, moment: dt.date = dt.date(2025, 11, 1)) -> DataFrame:
    """How likely each user is to stay away for the two months from ``moment`` on."""
    seen = events(spark, source_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return stay_away_risk(seen.select("user_id", F.to_date("event_time").alias("day")).distinct(), moment)
