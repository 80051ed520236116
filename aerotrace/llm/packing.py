"""Pack tokenized documents into training sequences of a fixed capacity.

Harmonic packing: every piece has one of the lengths ``capacity // k``, and a
sequence takes exactly ``k`` pieces of that class.  A document is cut into the
longest such pieces that fit, so it ends in a few cuts and a full sequence
wastes less than ``k`` tokens.  Classes fill independently of each other: a
worker numbers its own pieces, and one small table of counts per worker and
class turns these numbers into sequences.  The last sequence of each class may
lack pieces.  These leftovers are fewer than the sum of all ``k``, whatever the
input's size, and share sequences with each other, longest first.

Defined results: a null or empty text holds only the end-of-document token.
Every row is a document of its own, also when rows repeat.  An empty table
gives no pieces.  Only the named columns are read.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotrace.llm.storage import read_table
from aerotrace.llm.words import text_slices
from aerotrace.staging import keep

END_OF_DOCUMENT = 0
CAPACITY = 1024
LONG_TEXT = 1_000_000
LONG_SPACE = 100_000

# No token of a byte-level vocabulary spans a space between other characters,
# so a very long text is tokenized in parts that end there.
LONG_PART = re.compile(r".{%d}.*?\S(?= \S)" % LONG_TEXT, re.DOTALL)


SPACE_RUN = re.compile(r"\s{%d}" % LONG_SPACE)

# How a byte-level vocabulary splits text before merging bytes within a part.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for a byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteTokenizer:
    """Ids of texts as packed little-endian 32-bit integers.

    ``definition`` is a tokenizer file's JSON text: a byte-level BPE model whose
    ids follow the order of its merges.  Where a text spells out one of the file's added
    tokens, that token's id stands for it, unless ``added_tokens`` is false.

    The fast encoder cannot read a very long run of white space; texts with one go to the
    slower library that the file is made for.
    """

    def __init__(self, definition: str, added_tokens: bool = True):
        import tiktoken

        vocabulary = json.loads(definition)["model"]["vocab"]
        special = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]}
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        encoding = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)
        self.merge = partial(encoding.encode, allowed_special="all") if added_tokens else encoding.encode_ordinary
        self.definition, self.added_tokens = definition, added_tokens

    @cached_property
    def slow(self):
        """The other library's tokenizer, which takes memory that few texts call for."""
        from tokenizers import Tokenizer

        slow = Tokenizer.from_str(self.definition)
        slow.encode_special_tokens = not self.added_tokens
        return slow

    def encode(self, text: str) -> bytes:
        if len(text) >= LONG_SPACE and SPACE_RUN.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(text) <= LONG_TEXT:
            return np.array(self.merge(text), "<u4").tobytes()
        parts, done = [], 0
        for part in LONG_PART.finditer(text):
            parts.append(part.group())
            done = part.end()
        return b"".join(np.array(self.merge(part), "<u4").tobytes() for part in (*parts, text[done:]))


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut ``tokens`` into the longest lengths ``capacity // k`` that fit."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        # The least k whose class fits the rest.
        lengths.append(capacity // (capacity // (rest + 1) + 1))
        rest -= lengths[-1]
    return lengths


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``doc_tokens``, the
    piece's ``ids`` (packed little-endian 32-bit), and the ``worker`` that made
    it with its ``place`` among that worker's pieces of this length.

    ``tokenizer`` is the JSON text of the tokenizer's file.
    """
    source = docs.select(F.col(key), F.col(text))
    schema = "start long, length long, doc_tokens long, ids binary, worker int, place long"
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches):
        encode, worker, places = ByteTokenizer(tokenizer).encode, TaskContext.get().partitionId(), {}
        for batch in batches:
            for part in text_slices(batch, text):
                rows, of = [], []
                for row, value in enumerate(part.column(text).to_pylist()):
                    ids = encode(value or "") + end
                    tokens, start = len(ids) // 4, 0
                    for length in piece_lengths(tokens, capacity):
                        place = places.get(length, 0)
                        places[length] = place + 1
                        of.append(row)
                        rows.append((start, length, tokens, ids[4 * start: 4 * (start + length)], worker, place))
                        start += length
                columns = [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(of)), *columns],
                    [key, "start", "length", "doc_tokens", "ids", "worker", "place"])

    return source.mapInArrow(cut, f"`{key}` {source.schema[key].dataType.simpleString()}, {schema}")


def share_sequences(leftovers: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place left-over pieces, longest first, each in the first sequence with
    room: (length, number among its length, sequence, offset)."""
    used: list[int] = []
    placed = []
    for length in sorted(leftovers, reverse=True):
        sequence = 0
        for number in range(leftovers[length]):
            while sequence < len(used) and used[sequence] + length > capacity:
                sequence += 1
            if sequence == len(used):
                used.append(0)
            placed.append((length, number, sequence, used[sequence]))
            used[sequence] += length
    return placed


def fill_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece of ``cut_documents`` its ``sequence_id`` and ``offset``.

    Other columns pass through; ``worker`` and ``place`` are used up.
    """
    spark = pieces.sparkSession
    pieces = keep(pieces, "pieces")
    made = pieces.groupBy("length", "worker").agg(F.count("*").alias("made"))
    before = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    firsts = made.select("length", "worker", F.coalesce(F.sum("made").over(before), F.lit(0)).alias("first"))

    # One row per length, so at most 2 * sqrt(capacity) rows.
    totals = {row["length"]: row["made"] for row in made.groupBy("length").agg(F.sum("made").alias("made")).collect()}
    classes, sequences, leftovers = [], 0, {}
    for length, total in sorted(totals.items(), reverse=True):
        full, leftovers[length] = divmod(total, capacity // length)
        classes.append((length, sequences, full * (capacity // length)))
        sequences += full
    shared = [(length, number, sequences + sequence, offset)
              for length, number, sequence, offset in share_sequences(leftovers, capacity)]
    classes = spark.createDataFrame(classes, "length long, first_sequence long, in_full long")
    shared = spark.createDataFrame(shared, "length long, number long, shared_sequence long, shared_offset long")

    position = F.col("first") + F.col("place")
    fits = F.floor(F.lit(capacity) / F.col("length"))
    return (
        pieces.join(firsts, ["length", "worker"]).join(F.broadcast(classes), "length")
        .withColumn("number", position - F.col("in_full"))
        .join(F.broadcast(shared), ["length", "number"], "left")
        .withColumn("sequence_id", F.coalesce("shared_sequence", F.col("first_sequence") + F.floor(position / fits)))
        .withColumn("offset", F.coalesce("shared_offset", position % fits * F.col("length")))
        .select(*(name for name in pieces.columns if name not in ("worker", "place")), "sequence_id", "offset")
    )


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text, from ``folder`` or that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its token ids."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
    return fill_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
