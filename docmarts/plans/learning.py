"""Learned models with Spark ML: spam scoring, issue-type prediction, product lists.

Training and scoring run as distributed Spark ML pipelines (tokenising,
hashed term frequencies, naive Bayes or logistic regression) on the cluster;
nothing is collected to the driver beyond the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.functions.text import normalize_label
from docmarts.operators.cleaning import dedup_first, dedup_latest
from docmarts.plans.common import raw
from docmarts.session import saved

# Log-odds are divided by this before the logistic map, so scores spread over (0, 1).
_MARGIN_SCALE = 10.0


def _tokens_tf(input_col: str, features: int, binary: bool) -> list:
    """White-space tokens (case folded; punctuation and links kept as tokens), hashed."""
    tok = RegexTokenizer(inputCol=input_col, outputCol="__tok", pattern=r"\s+", toLowercase=True)
    tf = HashingTF(inputCol="__tok", outputCol="features", numFeatures=features, binary=binary)
    return [tok, tf]


def moderation_flag_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spam score for held-out reviewed reviews and for every unreviewed review.

    Reviews are taken in their latest state.  Reviewed ones (flags present)
    with ``review_id % 5 != 0`` train a Bernoulli naive Bayes model on the
    review's words; ``review_id % 5 == 0`` is the held-out test set.
    """
    r = dedup_latest(raw(spark, source_dir, "moderation_queue"), ["review_id"], ["_seq"]).select(
        "review_id", "flags", F.coalesce("content", F.lit("")).alias("text"))
    spam = F.exists(F.coalesce("flags", F.array()), lambda f: F.lower(F.trim(f)) == "spam")
    r = r.withColumn("label", F.when(F.col("flags").isNotNull(), spam.cast("double")))
    test = (F.col("review_id") % 5) == 0
    train = r.where(F.col("label").isNotNull() & ~test)
    # Bernoulli naive Bayes: one aggregation pass over the training rows.
    model = Pipeline(stages=_tokens_tf("text", 1 << 16, binary=True) + [
        NaiveBayes(labelCol="label", featuresCol="features", modelType="bernoulli", smoothing=1.0)]).fit(train)
    scored = model.transform(r.where((F.col("label").isNotNull() & test) | F.col("label").isNull()))
    # The log-odds margin keeps its order where class probabilities round to 0 or 1.
    raw_scores = vector_to_array("rawPrediction")
    margin = raw_scores[1] - raw_scores[0]
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin / F.lit(_MARGIN_SCALE)))
    return scored.select("review_id", score.alias("spam_score"), (margin >= 0).alias("predicted"))


def ticket_issue_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted issue type for held-out labelled tickets and for tickets without one.

    Tickets are their first documents; the label is the issue type trimmed
    and lower-cased; the feature is the messages joined by spaces.
    ``ticket_id % 5 == 0`` with non-empty messages is the held-out test set.
    """
    t = dedup_first(raw(spark, source_dir, "support_tickets"), ["ticket_id"]).select(
        "ticket_id", F.coalesce(F.array_join("messages", " "), F.lit("")).alias("text"),
        normalize_label("issue_type").alias("issue"))
    labelled = F.col("issue").isNotNull() & (F.col("issue") != "")
    test = labelled & ((F.col("ticket_id") % 5) == 0) & (F.col("text") != "")
    train = t.where(labelled & ~test)
    indexer = StringIndexer(inputCol="issue", outputCol="label", handleInvalid="keep")
    featurize = Pipeline(stages=[indexer] + _tokens_tf("text", 1 << 16, binary=False)).fit(train)
    # Logistic regression passes over the rows once per iteration: keep them in memory.
    rows = featurize.transform(train).select("label", "features").cache()
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=30, regParam=0.05,
                            family="multinomial").fit(rows)
    rows.unpersist()
    labels = featurize.stages[0].labels
    scored = lr.transform(featurize.transform(t.where(test | ~labelled)))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select("ticket_id", F.element_at(names, F.col("prediction").cast("int") + 1)
                         .alias("predicted_issue"))


# Weight of each interaction kind in a user's product scores.
ACTION_WEIGHTS = {"view": 1.0, "add_to_cart": 3.0, "purchase": 5.0}


def interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """(event_id, user_id, product_id, event_time, event_type) of views, cart additions and purchases."""
    from docmarts.plans.events import ENGAGEMENT_TYPES, events
    from docmarts.functions.details import parse_details
    ev = events(spark, source_dir).where(
        F.col("event_type").isin(*ENGAGEMENT_TYPES) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return ev.select("event_id", "user_id", parse_details("details")["product_id"].alias("product_id"),
                     "event_time", "event_type").where(F.col("product_id").isNotNull())


def holdout_split(inter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each user's latest purchase (ties: higher event id) held out; the rest trains."""
    purchases = inter.where(F.col("event_type") == "purchase")
    held = dedup_latest(purchases, ["user_id"], ["event_time", "event_id"])
    train = inter.join(held.select("event_id"), "event_id", "left_anti")
    return train, held


def top_products(train: DataFrame, catalog: DataFrame, k: int = 10, own_slots: int = 1,
                 weights: dict | None = None, decay_days: float = 30.0) -> DataFrame:
    """A ranked list of ``k`` distinct catalog products for every user with training interactions.

    The list holds the most popular catalog products (interactions over all
    users), with the last ``own_slots`` places given to the user's own
    strongest products (weighted, recency-decayed interactions) when they are
    not already listed.  The ``k`` most popular products are attached to each
    user as an array, so no join of users with products is formed; own
    candidates are the user's own rows.
    """
    weights = weights or ACTION_WEIGHTS
    w = F.lit(0.0)
    for kind, value in weights.items():
        w = F.when(F.col("event_type") == kind, F.lit(value)).otherwise(w)
    in_catalog = train.join(catalog, "product_id", "left_semi")
    counts = in_catalog.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("product_id")).limit(k).collect()
    if not top:
        return train.sparkSession.createDataFrame([], "user_id bigint, rank int, product_id bigint")
    # One common reference day keeps the order that each user's own last day would give.
    last = in_catalog.agg(F.max("event_time")).first()[0]
    age_days = F.datediff(F.lit(last), F.col("event_time"))
    own = in_catalog.groupBy("user_id", "product_id").agg(
        F.sum(w * F.exp(-age_days / F.lit(decay_days))).alias("own"))
    own_rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("own").desc(), "product_id"))
    # Scores: popular product at position p gets k - p; a user's own
    # product among its best ``own_slots`` lands just below the popular
    # products that keep their places.
    cut = own_slots + 0.5
    own_best = own.withColumn("__r", own_rank).where(F.col("__r") <= own_slots) \
        .select("user_id", "product_id", (F.lit(cut) - F.col("__r") / F.lit(own_slots + 1)).alias("score"))
    users = train.select("user_id").distinct()
    fill = users.select("user_id", F.posexplode(F.array(*[F.lit(r["product_id"]) for r in top]))
                        .alias("__p", "product_id")) \
        .select("user_id", "product_id", (F.lit(k) - F.col("__p")).cast("double").alias("score"))
    cand = fill.unionByName(own_best).groupBy("user_id", "product_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id")))
    return cand.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k) \
        .select("user_id", "rank", "product_id")


def recommend_products_implicit(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top-``k`` product lists per user from implicit feedback, stored as the recommendation table.

    Each user's latest purchase is held out of training so the lists can be
    evaluated against it.
    """
    from docmarts.session import run_dir
    from docmarts.sinks.tables import replace_table
    from docmarts.sources.collections import read_table
    catalog = raw(spark, source_dir, "product_price_history").select("product_id").distinct()
    # Both are read several times: stored, the event log is cleaned and its details are parsed only once.
    train, _ = holdout_split(saved(interactions(spark, source_dir), "interactions"))
    lists = top_products(saved(train, "training-interactions"), catalog, k)
    path = f"{run_dir(spark, 'recommendations')}/product_lists"
    replace_table(lists, path)
    return read_table(spark, path)
