"""Builds a training corpus from raw documents in five stages.

Every stage works on all that the one before kept, and its result is written
as Parquet before the next one starts, so a lost executor costs one stage at
most.  ``run(spark, source_dir)`` applies all of them to ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.llm import decontaminate, jaccard_join, line_dedup, quality, sentencepiece_codec
from docmarts.session import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on all usable labels accepts."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = quality.with_scores(docs, quality.train(docs, labels), "__score")
    return scored.where("__score >= 0.5").drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; a document that loses all its text goes."""
    cut = line_dedup.without_repeats(docs)
    changed = F.col("removed_lines") > 0
    return cut.where(~changed | F.col("text").rlike(r"\S")) \
        .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")) \
        .drop("removed_lines")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.uncontaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn each text into piece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece_codec.encoded(docs, sentencepiece_codec.Vocabulary.load(model))
    return pieces.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-").lower())
    return docs
