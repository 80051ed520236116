"""From a crawl's documents to packed training sequences.

Each stage reads what the one before it wrote.  All but the last return documents
with their original columns:

1.  documents that break the quality rules go;
2.  one document of each group of near duplicates stays;
3.  documents that hold a benchmark item go;
4.  secrets are replaced by a mask;
5.  the texts are tokenized and packed into sequences.

Defined results: a document without words breaks the quality rules.  Of rows that share a
doc_id, the second stage keeps the one whose text comes first.  A stage may
get an empty table and then returns one.  Further columns of the documents pass
through the first four stages unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.llm.decontamination import leaked_items
from aerotrace.llm.near_duplicates import near_duplicate_components
from aerotrace.llm.packing import cut_documents, fill_sequences, read_tokenizer
from aerotrace.llm.quality_rules import judge_quality
from aerotrace.llm.secret_scan import scan_secrets
from aerotrace.llm.storage import broadcast_if_small, read_table, without_keys
from aerotrace.staging import keep

MASK = "[secret]"
# Documents at least so similar, in percent, are near duplicates.
ALIKE = 80


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    verdict = judge_quality(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    return verdict.where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    groups = keep(near_duplicate_components(docs, percent=ALIKE), "groups")
    left = without_keys(docs, groups.where("doc_id <> component_id"), "doc_id")
    # Few rows share their key; only these are sorted out by text.
    again = keep(groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 and doc_id is not null"), "repeated")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    one_each = left.join(broadcast_if_small(again.select("doc_id")), "doc_id", "left_semi").select(
        F.struct(*left.columns).alias("doc"), first.alias("place")).where("place = 1").select("doc.*")
    return without_keys(left, again, "doc_id").unionByName(one_each)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_keys(docs, leaked_items(docs, read_table(spark, tables_dir, "benchmark")), "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    masked = scan_secrets(docs, mask=MASK)
    length = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).drop("spans")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return fill_sequences(cut_documents(docs, read_tokenizer()))


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
