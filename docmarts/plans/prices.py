"""Price-history analytics.

A product's history is the ``price_changes`` list of its lowest-``_seq``
document.  Kept elements have a parseable date and a price that is neither
null nor NaN; list order is preserved, so "last" means last in the list.
Per-product questions are answered with higher-order array functions on that
one row: no explode, no grouping, no shuffle beyond the document dedup.
Price arithmetic is done on decimals of the prices' shortest text forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.functions.times import parse_utc
from docmarts.operators.cleaning import dedup_first, dedup_latest
from docmarts.plans.common import raw
from docmarts.plans.events import events, with_details
from docmarts.plans.reference_sql import CLEAN_EVENTS_SQL, KEPT_PRICE_CHANGES_SQL, json_field

PRICE = "decimal(20,6)"


def price_documents(history_raw: DataFrame) -> DataFrame:
    """Per product its first document, with ``kept``: array<struct<date, price, pos>>."""
    first = dedup_first(history_raw, ["product_id"])
    indexed = F.transform(
        F.col("price_changes"),
        lambda x, i: F.struct(F.to_date(parse_utc(x["date"])).alias("date"),
                              x["price"].alias("price"), i.alias("pos")))
    kept = F.filter(indexed, lambda x: x["date"].isNotNull() & x["price"].isNotNull() & ~F.isnan(x["price"]))
    return first.select("product_id", "currency", "current_price", kept.alias("kept"))


def price_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: number of kept changes, price range, first/last dates, last price, currency."""
    d = price_documents(raw(spark, source_dir, "product_price_history")).where(F.size("kept") > 0)
    prices = F.transform("kept", lambda x: x["price"])
    dates = F.transform("kept", lambda x: x["date"])
    return d.select(
        "product_id",
        F.size("kept").cast("bigint").alias("changes"),
        F.array_min(prices).alias("min_price"),
        F.array_max(prices).alias("max_price"),
        F.array_min(dates).alias("first_change"),
        F.array_max(dates).alias("last_change"),
        F.try_element_at("kept", F.lit(-1))["price"].alias("last_price"),
        F.upper(F.trim("currency")).alias("currency"),
    )


def price_drop_alerts(spark: SparkSession, source_dir: str, threshold_pct: int = 20) -> DataFrame:
    """Products whose last listed price is at least ``threshold_pct`` percent below the one before."""
    d = price_documents(raw(spark, source_dir, "product_price_history")).where(F.size("kept") >= 2)
    prev = F.try_element_at("kept", F.lit(-2))["price"]
    last = F.try_element_at("kept", F.lit(-1))["price"]
    dp, dl = prev.cast(PRICE), last.cast(PRICE)
    hit = (dl * 100 <= dp * (100 - threshold_pct)) & (dp > 0)
    return d.where(hit).select(
        "product_id",
        prev.alias("previous_price"),
        last.alias("last_price"),
        F.round((dp - dl) * 100 / dp, 2).cast("double").alias("drop_pct"),
        F.try_element_at("kept", F.lit(-1))["date"].alias("last_change"),
    )


def current_price_mismatch(spark: SparkSession, source_dir: str, tolerance: str = "0.005") -> DataFrame:
    """Products whose stated current price differs from their last listed change by more than a half cent."""
    d = price_documents(raw(spark, source_dir, "product_price_history")).where(
        (F.size("kept") > 0) & F.col("current_price").isNotNull() & ~F.isnan("current_price"))
    last = F.try_element_at("kept", F.lit(-1))["price"]
    diff = F.col("current_price").cast(PRICE) - last.cast(PRICE)
    return d.where(F.abs(diff) > F.lit(tolerance).cast(PRICE)).select(
        "product_id", "current_price", last.alias("last_price"),
        F.round(diff, 2).cast("double").alias("difference"), "currency",
    )


def price_intervals(history_raw: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of each product's listed prices.

    On equal dates the later element in list order wins; ``valid_to`` is null
    for the last interval.
    """
    d = price_documents(history_raw).select("product_id", F.explode("kept").alias("k")) \
        .select("product_id", "k.date", "k.price", "k.pos")
    per_date = dedup_latest(d, ["product_id", "date"], ["pos"])
    w = Window.partitionBy("product_id").orderBy("date")
    return per_date.select("product_id", F.col("date").alias("valid_from"),
                           F.lead("date").over(w).alias("valid_to"), "price")


def product_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with a time and a product: event_id, product_id, event_time, amount and UTC ``day``."""
    bought = (F.col("event_type") == "purchase") & F.col("event_time").isNotNull()
    return with_details(events(spark, source_dir).where(bought)).where(F.col("product_id").isNotNull()) \
        .select("event_id", "product_id", "event_time", "amount", F.to_date("event_time").alias("day"))


def price_as_of_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchase valued at the product's listed price in force on the purchase date.

    A product's prices are one row, so each purchase meets one list and takes
    its latest entry up to the day; of equal dates the later in the list counts.
    """
    prices = price_documents(raw(spark, source_dir, "product_price_history")).select("product_id", "kept")
    so_far = F.filter("kept", lambda x: x["date"] <= F.col("day"))
    latest = F.array_max(F.transform(so_far, lambda x: F.struct(x["date"], x["pos"], x["price"])))
    return product_purchases(spark, source_dir).join(prices, "product_id", "left").withColumn("latest", latest).select(
        "event_id", "product_id", "event_time", "amount", F.col("latest.price").alias("price_as_of"),
        F.col("latest.date").alias("change_date"))


def price_changes(history_raw: DataFrame) -> DataFrame:
    """Days on which a product's listed price became another one: product_id, change_date, old_price, new_price."""
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return price_intervals(history_raw).withColumn("old_price", before).where("old_price <> price") \
        .select("product_id", F.col("valid_from").alias("change_date"), "old_price", F.col("price").alias("new_price"))


def price_change_impact(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Purchases in the ``days`` before each price change and in as many from its day on.

    Purchases are counted per product and day first, and a change looks up just
    its own days, so neither a bestseller nor a long history makes a large join.
    """
    changes = price_changes(raw(spark, source_dir, "product_price_history")) \
        .withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))) \
        .withColumn("day", F.date_add("change_date", F.col("offset")))
    daily = product_purchases(spark, source_dir).groupBy("product_id", "day").agg(F.count("*").alias("purchases"))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("purchases"))), F.lit(0))
    return changes.join(daily, ["product_id", "day"], "left").groupBy("product_id", "change_date", "old_price", "new_price").agg(
        total(F.col("offset") < 0).alias("purchases_before"), total(F.col("offset") >= 0).alias("purchases_after"))


PRICE_CHANGE_IMPACT_SQL = f"""
WITH e AS ({CLEAN_EVENTS_SQL}),
p AS (
    SELECT {json_field('details', 'product_id', 'bigint')} AS product_id, CAST(event_time AS DATE) AS day
    FROM e WHERE event_type = 'purchase' AND event_time IS NOT NULL),
k AS (SELECT product_id, date, arg_max(price, pos) AS new_price FROM ({KEPT_PRICE_CHANGES_SQL}) GROUP BY ALL),
c AS (SELECT *, lag(new_price) OVER (PARTITION BY product_id ORDER BY date) AS old_price FROM k)
SELECT c.product_id, c.date AS change_date, old_price, new_price,
       count(*) FILTER (WHERE p.day < c.date) AS purchases_before, count(*) FILTER (WHERE p.day >= c.date) AS purchases_after
FROM c LEFT JOIN p ON p.product_id = c.product_id AND p.day BETWEEN c.date - 7 AND c.date + 6
WHERE old_price <> new_price GROUP BY ALL
"""
