"""Write a corpus in random order as shards of equal row counts.

A two-pass external shuffle.  The first pass scatters rows by a seeded hash
into buckets that fit in memory.  The second pass puts each bucket in a fixed
order and shuffles it (Fisher-Yates) with a generator seeded by the bucket.  The
buckets end to end are one random order of all rows, and each shard is an equal
stretch of it.  Each bucket has a task of its own.  The same rows, seed and bucket size
always give the same shards.

Defined results: null texts count as empty.  Rows with null or repeated keys are
kept as they are; rows that repeat both key and text share a bucket, where a hash of
their other columns orders them.  An empty table gives no rows.  All columns are written; ``shard`` and ``slot`` take the
place of input columns of these names.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrace.llm.storage import broadcast_if_small, read_table
from aerotrace.staging import keep, new_folder

BUCKET_BYTES = 64 << 20
ROW_BYTES = 16


def text_size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text",
                 seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` under ``folder`` as ``shards`` shards, each in the order of
    ``slot``, and return them with ``shard`` and ``slot``.  Row counts of shards
    differ by one at most."""
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(text_size(text)).alias("bytes"), F.count("*").alias("rows")).first()
    buckets = max(1, math.ceil((total["bytes"] or 0) / bucket_bytes))
    rows = total["rows"]
    # Maps have no hash.
    hashed = [field.name for field in docs.schema if "map<" not in field.dataType.simpleString()]
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(buckets)).cast("int").alias("bucket"),
        F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.xxhash64(*hashed).alias("row_key"),
        F.struct(*docs.columns).alias("doc"))
    # One row per bucket: their running sum is small work for one task.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = broadcast_if_small(keep(scattered.groupBy("bucket").agg(F.count("*").alias("held")).select(
        "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")), "buckets"))
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])

    def shuffle(batches):
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        bucket = pa.Table.from_batches(held)
        number, first = bucket["bucket"][0].as_py(), bucket["first"][0].as_py()
        bucket = bucket.take(pc.sort_indices(bucket, [(name, "ascending") for name in ("key", "text_key", "row_key")]))
        order = np.arange(len(bucket))
        np.random.default_rng([seed, number]).shuffle(order)
        place = first + np.arange(len(bucket))
        shard = place * shards // rows
        slot = place - -(-shard * rows // shards)
        shuffled = pa.Table.from_struct_array(bucket["doc"].take(pa.array(order)))
        yield from (shuffled.append_column("shard", pa.array(shard, pa.int32()))
                    .append_column("slot", pa.array(slot)).to_batches(max_chunksize=10_000))

    (scattered.join(firsts, "bucket").repartitionById(buckets, "bucket").mapInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
    return docs.sparkSession.read.schema(schema).parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document in a shuffled copy of the corpus, with
    size and checksum of the text as read back from the shards."""
    docs = read_table(spark, tables_dir, "documents")
    return write_shards(docs, new_folder(spark, "shards"), shards).select(
        "doc_id", text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
