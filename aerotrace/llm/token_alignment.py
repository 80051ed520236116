"""Align the tokens of two tokenizers over the same texts.

For moving embeddings or per-token data from one vocabulary to another: which
tokens of each side cover the same characters, and which pairs of tokens meet most
often in the corpus.

Both tokenizers encode the whole text.  Where a token of each side ends at the same
byte and the next token of each side begins with a space, both start a new word: such
an anchor cuts the text into windows of a few tokens, which can be aligned on their
own.  Most windows are words seen before, so their alignment is looked up by their
token ids.  A window without spaces, however long, is aligned by walking along both
sides once.

Pairs of tokens are then counted over the corpus.  There are at most as many pairs
as the two vocabularies allow, so the table of pairs stops growing with the corpus; it
is sent to all workers if it is small, and joined by shuffle if not.

Defined results: texts that are null or empty, or that a tokenizer does not give back
byte for byte, have no tokens.  Every row is a document of its own, also when rows
repeat.  An empty table gives no rows.  Only the named columns are read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.packing import ByteTokenizer, byte_characters, read_tokenizer
from aerotrace.llm.storage import broadcast_if_small, read_table
from aerotrace.llm.words import text_slices
from aerotrace.staging import keep

SLICE_BYTES = 1 << 20
# A worker forgets its alignments when they hold so many tokens.
MEMO_TOKENS = 3_000_000

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<a: int, b: int, times: int>>")


class Vocabulary:
    """The bytes of each token, their number, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = [len(token) for token in tokens]
        self.sizes = np.array(self.lengths, np.int64)
        self.spaced = np.array([token[:1] == b" " for token in tokens])

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class ByteSide:
    """A byte-level tokenizer, from its file's JSON text.  It is given a space first,
    as the other side adds one."""

    def __init__(self, definition: str):
        entries = json.loads(definition)
        ids = entries["model"]["vocab"] | {token["content"]: token["id"] for token in entries["added_tokens"]}
        byte, tokens = byte_characters(), [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            tokens[number] = bytes(byte[character] for character in token)
        self.vocabulary = Vocabulary(tokens)
        self.tokenizer = ByteTokenizer(definition, added_tokens=False)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.tokenizer.encode(" " + text), "<u4")


class PieceSide:
    """A sentence-piece tokenizer, from its file's bytes."""

    BYTE = re.compile("<0x([0-9A-F]{2})>")

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = [self.tokenizer.id_to_piece(number) for number in range(self.tokenizer.get_piece_size())]
        self.vocabulary = Vocabulary([
            bytes.fromhex(found[1]) if (found := self.BYTE.fullmatch(piece)) else piece.replace("▁", " ").encode()
            for piece in pieces])

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, num_threads=1), "<u4")


def align_window(a: list[int], b: list[int], a_lengths: list[int], b_lengths: list[int]) -> tuple[str, int, list]:
    """Groups of a window as text (``a1,a2|b1;a3|b2``), their number, and the linked
    pairs of ids, one for each pair of tokens that share a byte.  Both sides have the
    same number of bytes; lengths are by id.  A pair is one number: ``a`` in the upper
    32 bits, ``b`` in the lower."""
    groups, links, count = f"{a[0]}", [a[0] << 32 | b[0]], 1
    i = j = 0
    others = f"{b[0]}"
    ahead = a_lengths[a[0]] - b_lengths[b[0]]  # bytes that side a has read beyond side b
    while True:
        if ahead == 0:
            groups += "|" + others
            i, j = i + 1, j + 1
            if i == len(a):
                return groups, count, links
            groups += f";{a[i]}"
            others = f"{b[j]}"
            ahead = a_lengths[a[i]] - b_lengths[b[j]]
            count += 1
        elif ahead < 0:
            i += 1
            groups += f",{a[i]}"
            ahead += a_lengths[a[i]]
        else:
            j += 1
            others += f",{b[j]}"
            ahead -= b_lengths[b[j]]
        links.append(a[i] << 32 | b[j])


class Aligner:
    """Aligns texts one after the other and remembers windows."""

    def __init__(self, a_side, b_side):
        self.a_side, self.b_side, self.memo, self.held = a_side, b_side, {}, 0

    def window(self, key: tuple[bytes, bytes]) -> tuple[str, int, bytes]:
        """Alignment of a window given as the packed ids of both sides, with its links
        as packed 64-bit numbers."""
        a, b = key
        groups, count, links = align_window(
            array("I", a), array("I", b), self.a_side.vocabulary.lengths, self.b_side.vocabulary.lengths)
        self.held += len(links)
        if self.held > MEMO_TOKENS:
            self.memo, self.held = {}, len(links)
        self.memo[key] = found = groups, count, array("q", links).tobytes()
        return found

    def windows(self, a: np.ndarray, b: np.ndarray) -> list[tuple[bytes, bytes]]:
        """Cut both sides of a text at its anchors."""
        a_side, b_side = self.a_side.vocabulary, self.b_side.vocabulary
        a_ends, b_ends = np.cumsum(a_side.sizes[a]), np.cumsum(b_side.sizes[b])
        # The last token of both sides ends with the text and needs no test.
        partner = np.searchsorted(b_ends, a_ends[:-1])
        anchors = np.flatnonzero((b_ends[partner] == a_ends[:-1]) & a_side.spaced[a[1:]])
        anchors = anchors[b_side.spaced[b[partner[anchors] + 1]]]
        a_cuts = [0, *(4 * anchors + 4).tolist(), 4 * len(a)]
        b_cuts = [0, *(4 * partner[anchors] + 4).tolist(), 4 * len(b)]
        a, b = a.tobytes(), b.tobytes()
        return [(a[i:k], b[j:l]) for i, k, j, l in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])]

    def align(self, text: str | None) -> tuple:
        """Values of ``ALIGNED``, with ``links`` as packed pairs and their counts."""
        if text:
            a, b, whole = self.a_side.encode(text), self.b_side.encode(text), b" " + text.encode()
        if not text or self.a_side.vocabulary.join(a) != whole or self.b_side.vocabulary.join(b) != whole:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = [self.memo.get(key) or self.window(key) for key in self.windows(a, b)]
        groups, counts, links = zip(*found)
        links = np.frombuffer(b"".join(links), np.int64)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return len(a), len(b), sum(counts), len(links), digest, *np.unique(links, return_counts=True)


def align_texts(docs: DataFrame, a_definition: str, b_model: bytes, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key`` and the columns of ``ALIGNED`` for every text: numbers of tokens, groups
    and links, a digest of the groups, and the distinct linked pairs of ids with how
    many times each is linked."""
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {ALIGNED}"

    def run(batches):
        aligner = Aligner(ByteSide(a_definition), PieceSide(b_model))
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                *columns, pairs, times = zip(*map(aligner.align, part.column(text).to_pylist()))
                offsets = np.cumsum([0, *map(len, pairs)])
                pairs, times = np.concatenate(pairs), np.concatenate(times)
                links = pa.StructArray.from_arrays(
                    [pa.array(values.astype(np.int32)) for values in (pairs >> 32, pairs & 0xFFFFFFFF, times)],
                    ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), *(pa.array(column, pa.int64()) for column in columns[:4]),
                     pa.array(columns[4], pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)],
                    [key, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select(key, text).mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Linked pairs of ids: ``a``, ``b``, ``documents`` that hold them linked, and
    whether no other pair of ``a`` is in more (``best``)."""
    pairs = keep(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents")), "pairs")
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def align_corpus(docs: DataFrame, a_definition: str, b_model: bytes, key: str = "doc_id",
                 text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The aligned documents and the pairs of ids.

    Documents have ``n_best``, their links whose pair is the best of its ``a``, and
    ``count_sum``, the sum over their links of the pair's ``documents``.
    """
    aligned = keep(align_texts(docs, a_definition, b_model, key, text).withColumn(
        "row", F.monotonically_increasing_id()), "aligned")
    pairs = keep(count_pairs(aligned), "pair-counts")
    sums = aligned.select("row", F.inline("links")).join(broadcast_if_small(pairs), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    totals = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select(
        key, "n_a", "n_b", "n_groups", "n_links", *totals, "groups_sha256"), pairs


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A sentence-piece model file, from ``folder`` or that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both vocabularies meet in every document."""
    return align_corpus(read_table(spark, tables_dir, "documents"), read_tokenizer(), read_pieces())[0]
