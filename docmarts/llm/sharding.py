"""Balanced shards through fixed virtual slots.

Each record belongs for good to one of some thousand slots, by a hash of its
id.  A versioned table maps slots to shards.  Rebalancing sums the bytes of
each slot and writes a new version of that table that moves few slots, so most
records keep their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.session import run_dir, saved

SLOTS = 4096


def slot_of(doc_id: str, digest: str, slots: int = SLOTS) -> Column:
    """The slot of a record; one without an id goes by its text's digest."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(doc_id).cast("long"), F.col(digest))), F.lit(slots)).cast("int")


def assign(slot_bytes: DataFrame, shards: int, current: DataFrame | None = None, tolerance: float = 0.01) -> DataFrame:
    """A map (virtual_slot, shard) that levels the bytes of ``slot_bytes(virtual_slot, bytes)``.

    Slots are taken from the heaviest down.  A slot without a valid shard in
    ``current`` goes to the lightest shard.  A placed one moves there only if
    its shard is over the mean by more than ``tolerance`` and the lightest one
    is not so afterwards.  The one row that this works on holds an entry per slot.
    """
    if current is None:
        placed = slot_bytes.withColumn("was", F.lit(-1))
    else:
        placed = slot_bytes.join(current.select("virtual_slot", F.col("shard").alias("was")), "virtual_slot", "left") \
            .withColumn("was", F.when((F.col("was") >= 0) & (F.col("was") < shards), F.col("was")).otherwise(-1))
    row = placed.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("bytes")).alias("less"), "virtual_slot", F.col("was").cast("int").alias("was")))).alias("slots"))
    return row.selectExpr(f"""explode(aggregate(
        slots,
        named_struct(
            'loads', transform(sequence(0, {shards - 1}), i ->
                aggregate(filter(slots, s -> s.was = i), 0L, (sum, s) -> sum - s.less)),
            'most', {1 + tolerance} * aggregate(slots, 0L, (sum, s) -> sum - s.less) / {shards},
            'map', cast(array() as array<struct<virtual_slot: int, shard: int>>)),
        (state, s) -> transform(
            array(if(s.was < 0 or (state.loads[s.was] > state.most and array_min(state.loads) - s.less <= state.most),
                cast(array_position(state.loads, array_min(state.loads)) - 1 as int), s.was)),
            goal -> named_struct(
                'loads', transform(state.loads, (load, i) ->
                    load + if(i = goal, -s.less, 0L) + if(i = s.was, s.less, 0L)),
                'most', state.most,
                'map', concat(state.map, array(named_struct('virtual_slot', s.virtual_slot, 'shard', goal)))))[0]
    ).map) as entry""").select("entry.*")


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write a version of the slot map beside the earlier ones and return it as stored."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.schema("virtual_slot int, shard int").parquet(path)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 16), CRC-32 of the text (null as empty) and virtual slot of each record."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32")) \
        .withColumn("virtual_slot", slot_of("doc_id", "text_crc32"))


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Give each measured record its shard, and its place in the shard, counted from 0 without gaps.

    Places are counted within a slot and moved on by the rows of the shard's
    earlier slots, so no task handles a whole shard.
    """
    rows = records.groupBy("virtual_slot").agg(F.count("*").alias("rows")).join(F.broadcast(slot_map), "virtual_slot")
    order = Window.partitionBy("shard").orderBy("virtual_slot")
    starts = rows.withColumn("start", F.sum("rows").over(order) - F.col("rows")).drop("rows")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.withColumn("place", F.row_number().over(within) - 1) \
        .join(F.broadcast(starts), "virtual_slot") \
        .withColumn("slot", F.col("start") + F.col("place")).drop("start", "place")


def balanced_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes.

    Null text counts as empty; rows that repeat an id share its slot.  An empty
    table gives no rows.
    """
    records = saved(measure(spark.read.parquet(f"{source_dir}/documents.parquet")), "shard-records")
    slot_bytes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    slot_map = store_map(assign(slot_bytes, shards), run_dir(spark, "slot-map"), 1)
    return place(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
