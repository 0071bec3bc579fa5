"""Shuffling a corpus into shards with two passes over bounded buckets.

The first pass scatters records by a seeded hash into buckets that fit in
memory, the second shuffles each bucket by Fisher-Yates and writes it. Bucket
sizes are known beforehand, so every record's place in the whole order, and
with it its shard, follows without another sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, work_dir
from quarry.sources.tables import read_table

BUCKET_BYTES = 16 << 20
COPIES_PER_BLOCK = 1000


def record_bytes(text):
    """UTF-8 bytes of a text and one for its end; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def numbered_copies(docs: DataFrame, bucket_bytes: int) -> DataFrame:
    """``docs`` as ``record`` and ``copy``, which numbers rows that repeat so often that they'd crowd a bucket; 0 for others.

    Such rows are counted instead of being sent to one task, and written out again in blocks.
    """
    checkpoint_root(docs.sparkSession)
    key = F.struct("doc_id", F.xxhash64("text").alias("content"))
    records = docs.select(F.struct("*").alias("record"), key.alias("key"))
    crowds = docs.groupBy(key.alias("key")).agg(F.count("*").alias("n"), F.max(record_bytes(F.col("text"))).alias("size")).where(
        F.col("n") * F.col("size") > bucket_bytes // 4).where("n > 1").select(F.xxhash64("key").alias("crowd")).checkpoint()
    single = records.select("record", F.lit(0).cast("long").alias("copy"))
    if crowds.isEmpty():
        return single
    own = F.xxhash64("key") == F.col("crowd")
    crowds = F.broadcast(crowds)  # at most about four per bucket, each of a few bytes
    blocks = (records.join(crowds, own, "left_semi").groupBy("record").agg(F.count("*").alias("n"))
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES_PER_BLOCK).cast("long"))))
              .repartition("record", "start"))
    repeated = blocks.select("record", F.explode(F.sequence("start", F.least(F.col("start") + COPIES_PER_BLOCK, "n") - 1)).alias("copy"))
    return records.join(crowds, own, "left_anti").select("record", F.lit(0).cast("long").alias("copy")).unionByName(repeated)


def shuffle_into_shards(docs: DataFrame, path: str, shards: int = 16, bucket_bytes: int = BUCKET_BYTES,
                        seed: int = 17) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders under ``path`` and return them as read back.

    Shards are consecutive runs of the shuffled order, so their row counts
    differ by one at most and ``slot`` numbers a shard's records from 0. All
    columns of ``docs`` must be sortable; ``shard`` and ``slot`` are replaced.
    Repeated rows are kept and spread over buckets. An empty table gives an empty table.
    """
    docs = docs.drop("shard", "slot")
    total_bytes, total = docs.agg(F.sum(record_bytes(F.col("text"))), F.count("*")).first()
    buckets = -(-(total_bytes or 1) // bucket_bytes)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "record.doc_id", "record.text", "copy"), F.lit(buckets))
    scattered = numbered_copies(docs, bucket_bytes).select(bucket.alias("bucket"), "record")
    # One row per bucket: the window and the broadcast are bounded by the number of buckets.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("bucket_start"))
    # Sorting first makes the seeded shuffle independent of the order in which records arrive.
    shuffled = scattered.groupBy("bucket").agg(F.collect_list("record").alias("records")).select(
        "bucket", F.posexplode(F.shuffle(F.sort_array("records"), F.lit(seed))).alias("place", "record"))
    position = F.col("bucket_start") + F.col("place")
    placed = shuffled.join(F.broadcast(starts), "bucket").select(
        "record", position.alias("position"),
        F.expr(f"((bucket_start + place + 1) * {shards} - 1) div {max(total, 1)}").cast("int").alias("shard"))
    slot = F.col("position") - F.expr(f"(shard * {total}L) div {shards}")
    placed.select("record.*", "shard", slot.alias("slot")).write.partitionBy("shard").mode("overwrite").parquet(path)
    schema = placed.select("record.*", slot.alias("slot"), "shard").schema
    return docs.sparkSession.read.schema(schema).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into sixteen shards and report where each one lies."""
    path = f"{work_dir(spark, 'shards')}/documents"
    written = shuffle_into_shards(read_table(spark, data_dir, "documents"), path)
    return written.select(
        "doc_id", record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("int").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
