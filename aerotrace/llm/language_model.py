"""Score documents with an n-gram model of the corpus they come from.

Stupid backoff: a word's score is how often its n-gram occurs, over how often the
words before it occur; an n-gram never seen is replaced by the next shorter one at
``BACKOFF`` of its score.  Counts cover the whole corpus except the document being
scored, since any text would find its own n-grams.

Documents are dealt into blocks that fit in memory, and n-grams into ranges of
their hash.  Each block sends its distinct n-grams with their counts to the
ranges, a range adds them up and answers each block with the totals, and the block
joins these to its documents' n-grams and sums the scores.  An n-gram travels once
per block however frequent it is, so frequent words burden no single task.  A block
sends nothing to ranges of which it holds no n-gram, so there are never more rows
than n-grams.

Single words and pairs are counted first.  A longer n-gram can only occur in another
document if both of its parts do, so only such n-grams are sent; the others are unseen.

Defined results: a text without words has ``n_words`` 0 and a null score.
Repeated documents support each other.  A word that no other document holds scores
as if seen once, at one more backoff.  An empty table gives no rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.storage import read_table
from aerotrace.llm.words import sequence_hashes, word_hashes
from aerotrace.staging import keep

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 6 << 20
# Sizes counted at once; longer n-grams wait for the counts of their parts.
FIRST_SIZES = (1, 2)

COUNTS = "block long, size int, range long, grams binary, counts binary"
TOTALS = "block long, size int, range long, totals binary"


def pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which compresses well."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T))


def unpack(packed: pa.BinaryScalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


class Grams:
    """The n-grams of one size in a block: where each ends, whose it is, and its hash.
    With ``parts``, the counts in other documents of the n-grams one word shorter, only
    those of which both parts occur there."""

    def __init__(self, owner: np.ndarray, words: np.ndarray, size: int, parts: np.ndarray | None = None):
        self.size, self.words = size, len(words)
        within = owner[size - 1:] == owner[: max(0, len(owner) - size + 1)]
        if parts is not None:
            within &= (parts[size - 1:] > 0) & (parts[size - 2: -1] > 0)
        self.ends = np.flatnonzero(within) + size - 1
        self.owner = owner[self.ends]
        self.hashes = sequence_hashes(words, size)[within]

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams in ascending order, and how often the block holds each."""
        return np.unique(self.hashes, return_counts=True)

    def elsewhere(self, totals: pa.Table) -> np.ndarray:
        """For each word of the block, how often other documents hold the n-gram that ends there."""
        keys, which, counts = np.unique(self.hashes, return_inverse=True, return_counts=True)
        own = np.ones(len(which), np.int64)
        # A document can only repeat what the block holds more than once.
        repeated = np.flatnonzero(counts[which] > 1)
        _, same, times = np.unique(
            self.owner[repeated] * len(keys) + which[repeated], return_inverse=True, return_counts=True)
        own[repeated] = times[same]
        answers = totals.filter(pc.equal(totals["size"], self.size)).sort_by("range")["totals"]
        corpus = np.concatenate([np.zeros(0, np.int64), *(unpack(one, np.uint64).astype(np.int64) for one in answers)])
        others = np.zeros(self.words, np.int64)
        others[self.ends] = corpus[which] - own
        return others


def count_ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Range of each key: equal stretches of the hash space, in ascending order."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def packed_counts(block: int, grams: list[Grams], ranges: int) -> pa.Table:
    """A row for each size and range that the block has n-grams of."""
    rows = []
    for one in grams:
        keys, counts = one.counted()
        held, begins = np.unique(count_ranges(keys, ranges), return_index=True)
        for number, begin, end in zip(held.tolist(), begins, [*begins[1:], len(keys)]):
            rows.append((block, one.size, number, pack(np.diff(keys[begin:end], prepend=np.uint64(0))),
                         pack(counts[begin:end].astype(np.uint32))))
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [[]] * 5
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    ["block", "size", "range", "grams", "counts"])


def first_counts(block: pa.Table, text: str, order: int, ranges: int) -> pa.Table:
    owner, words = word_hashes(block[text])
    grams = [Grams(owner, words, size) for size in FIRST_SIZES if size <= order]
    return packed_counts(block["block"][0].as_py(), grams, ranges)


def longer_counts(block: pa.Table, totals: pa.Table, text: str, size: int, ranges: int) -> pa.Table:
    """Counts of the n-grams of ``size`` whose parts occur in other documents."""
    owner, words = word_hashes(block[text])
    parts = None
    for shorter in range(FIRST_SIZES[-1], size):
        parts = Grams(owner, words, shorter, parts).elsewhere(totals)
    return packed_counts(block["block"][0].as_py(), [Grams(owner, words, size, parts)], ranges)


def range_totals(part: pa.Table) -> pa.Table:
    """Answer every block of a range with the corpus counts of its n-grams."""
    grams = [np.cumsum(unpack(one, np.uint64), dtype=np.uint64) for one in part["grams"]]
    counts = np.concatenate([unpack(one, np.uint32) for one in part["counts"]])
    keys, which = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(which, counts, len(keys))[which].astype(np.uint64)
    ends = np.cumsum([len(one) for one in grams])
    return part.select(["block", "size", "range"]).append_column("totals", pa.array(
        [pack(one) for one in np.split(totals, ends[:-1])], pa.binary()))


def block_scores(block: pa.Table, totals: pa.Table, key: str, text: str, order: int) -> pa.Table:
    """Sum of log scores per document.  ``n_single`` words were scored by their own
    count, and still lack the division by the corpus's number of words."""
    owner, words = word_hashes(block[text])
    score, single = np.zeros(len(words)), np.ones(len(words), bool)
    context = None
    for size in range(1, order + 1):
        grams = Grams(owner, words, size, None if size in FIRST_SIZES else context)
        others = grams.elsewhere(totals)
        if size == 1:
            score = np.where(others > 0, np.log(np.maximum(others, 1)), math.log(BACKOFF))
        else:
            # The shorter n-gram's score stands at one more backoff where this one is unseen.
            seen = np.flatnonzero(others)
            score[size - 1:][owner[size - 1:] == owner[: max(0, len(owner) - size + 1)]] += math.log(BACKOFF)
            score[seen] = np.log(others[seen]) - np.log(context[seen - 1])
            single[seen] = False
        context = others
    rows = len(block)
    return pa.table({
        key: block[key], "n_words": np.bincount(owner, minlength=rows),
        "log_sum": np.bincount(owner, score, rows).astype(float),
        "n_single": np.bincount(owner, single, rows).astype(np.int64)})


def corpus_scores(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``key``, ``n_words`` and ``score``, the mean natural log score of a word."""
    held = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(held / block_bytes))
    dealt = docs.select(key, text, F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).alias("block"))
    by_block = dealt.groupBy("block")
    counts = by_block.applyInArrow(lambda block: first_counts(block, text, order, blocks), COUNTS)
    totals = counts.groupBy("size", "range").applyInArrow(range_totals, TOTALS)
    for size in range(FIRST_SIZES[-1] + 1, order + 1):
        count = partial(longer_counts, text=text, size=size, ranges=blocks)
        counts = by_block.cogroup(totals.groupBy("block")).applyInArrow(count, COUNTS)
        totals = totals.unionByName(counts.groupBy("size", "range").applyInArrow(range_totals, TOTALS))
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, log_sum double, n_single long"
    sums = keep(by_block.cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, answers: block_scores(block, answers, key, text, order), schema), "scores")
    words = sums.agg(F.sum("n_words")).first()[0] or 0
    others = F.greatest(F.lit(words) - F.col("n_words"), F.lit(1))
    return sums.select(key, "n_words", F.when(F.col("n_words") > 0, (
        F.col("log_sum") - F.col("n_single") * F.log(others)) / F.col("n_words")).alias("score"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like the rest of the corpus."""
    return corpus_scores(read_table(spark, tables_dir, "documents"))
