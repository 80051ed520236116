"""Find documents that hold items of a benchmark, such as test questions.

An item counts as leaked when a document holds at least 80% of its distinct
five-word shingles, however long the document is.  Comparing each pair is not
needed: shingles are hashed, and an item's MinHash sketch is its smallest hashes.
A document that holds 80% of ``n`` shingles must hold one of any ``n // 5 + 1`` of
them, so a sketch of that size misses nothing; larger items keep ``MOST_KEPT``
hashes and are missed with a chance below 1e-11.

Items are partitioned by size.  The largest hash that any sketch of a partition
keeps bounds what a document must look up for it, so partitions of larger items
read a smaller part of each document's hashes.  A bit field of fixed size says
which hashes belong to sketches; documents without a hit end there.  It can only
let too much through, so it holds any number of items.  The remaining pairs are
joined by hash and checked on all shingles of the item.

Defined results: texts without words hold nothing and are held by nothing.  An
item of one to four words is one shingle, its whole sequence, and matches only
documents of exactly these words.  Repeated items are reported under each id, and
repeated documents each time.  Empty tables give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.storage import read_table
from aerotrace.llm.words import shingle_sets, text_slices
from aerotrace.staging import keep

CONTAINED = 0.8
MOST_KEPT = 16
FIELD_BITS = 24
BITS_PER_BUCKET = 1 << 15


def sketch_items(items: DataFrame, key: str, text: str, contained: float) -> DataFrame:
    """Per item with words: its ``shingles``, their smallest hashes (``sketch``)
    and its ``size_class``, the power of two of its size."""
    def sketch(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                sets = shingle_sets(part.column(text))
                kept = [min(MOST_KEPT, int((1 - contained) * len(one) + 1e-9) + 1) if len(one) else 0 for one in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(key),
                    pa.array([len(one).bit_length() for one in sets], pa.int32()),
                    pa.array([one[:size].view(np.int64) for one, size in zip(sets, kept)], pa.list_(pa.int64())),
                    pa.array([one.view(np.int64) for one in sets], pa.list_(pa.int64())),
                ], ["item", "size_class", "sketch", "shingles"])

    kind = items.schema[key].dataType.simpleString()
    schema = f"item {kind}, size_class int, sketch array<long>, shingles array<long>"
    return keep(items.select(key, text).mapInArrow(sketch, schema).where("size_class > 0"), "items")


def bit_field(hashes: DataFrame) -> np.ndarray:
    """Which of the 2 ** FIELD_BITS low-bit patterns occur in column ``hash``.

    Spark builds it; the driver gets 2 MB at most, for any number of rows.
    """
    low = F.col("hash").bitwiseAND((1 << FIELD_BITS) - 1)
    parts = (hashes.select(F.bitmap_bucket_number(low + 1).alias("bucket"), F.bitmap_bit_position(low + 1).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    field = np.zeros((1 << FIELD_BITS) // 8, np.uint8)
    for part in parts:
        begin = (part["bucket"] - 1) * BITS_PER_BUCKET // 8
        field[begin: begin + BITS_PER_BUCKET // 8] = np.frombuffer(part["bits"], np.uint8)
    return field


def in_field(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes & np.uint64((1 << FIELD_BITS) - 1)
    return (field[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1


def leaked_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED, doc_key: str = "doc_id",
                 item_key: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs (``doc_key``, ``item_key``, ``containment``): the item's share of
    shingles that the document holds, at least ``contained``."""
    items = sketch_items(items, item_key, text, contained)
    sketches = items.select("item", "size_class", F.explode("sketch").alias("hash"))
    # Hashes are unsigned, so in signed order the negative ones are the largest.
    order = F.struct(F.col("hash") < 0, F.col("hash"))
    largest = sketches.groupBy("size_class").agg(F.max_by("hash", order).alias("hash")).collect()
    partitions = [(np.uint64(row["hash"] % (1 << 64)),
                   bit_field(sketches.where(F.col("size_class") == row["size_class"]))) for row in largest]
    every = bit_field(items.select(F.explode("shingles").alias("hash")))

    def look_up(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                found = []
                for row, own in enumerate(shingle_sets(part.column(text))):
                    hits = [low[in_field(field, low)] for largest, field in partitions
                            if len(low := own[: np.searchsorted(own, largest, side="right")])]
                    if hits and len(hits := np.unique(np.concatenate(hits))):
                        found.append((row, hits.view(np.int64), own[in_field(every, own)].view(np.int64)))
                if found:
                    rows, hits, own = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(doc_key).take(pa.array(rows)), pa.array(hits, pa.list_(pa.int64())),
                         pa.array(own, pa.list_(pa.int64()))], ["doc", "hits", "own"])

    kind = docs.schema[doc_key].dataType.simpleString()
    found = docs.select(doc_key, text).mapInArrow(look_up, f"doc {kind}, hits array<long>, own array<long>")
    found = keep(found.withColumn("row", F.monotonically_increasing_id()), "hits")
    pairs = (found.select("row", F.explode("hits").alias("hash")).join(sketches, "hash")
             .select("row", "item").distinct())
    held = F.size(F.array_intersect("own", "shingles")) / F.size("shingles")
    return (pairs.join(found.select("row", "doc", "own"), "row").join(items.select("item", "shingles"), "item")
            .select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), held.alias("containment"))
            .where(F.col("containment") >= contained))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document holds which benchmark item."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
