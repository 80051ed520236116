"""Words, shingles and their 64-bit hashes for whole Arrow batches of text.

A word is a run of UTF-8 bytes outside space, tab, line feed, vertical tab,
form feed and carriage return.  Hashing works on the batch's byte buffer with
numpy, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SHINGLE_WORDS = 5

# Bytes hashed at once, few enough to stay in a core's cache.
_CHUNK_BYTES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEQUENCE = np.uint64(0xD6E8FEB86659FD93)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def _byte_codes() -> np.ndarray:
    """A random odd code per byte; A-Z share those of a-z and spaces are 0."""
    codes = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A"): ord("Z") + 1] = codes[ord("a"): ord("z") + 1]
    codes[list(SPACES)] = 0
    return codes


_CODES = _byte_codes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins
    (one more entry than texts).  A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word of the batch in order: the position of its text, and the
    hash of the word with A-Z in lower case."""
    data, offsets = text_bytes(texts)
    word = ~_IS_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    first[edges] = word[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data), _CHUNK_BYTES)))
    cuts = np.append(cuts[cuts < len(starts)], len(starts))
    begins = np.append(starts, len(data))
    longest = int((begins[cuts[1:]] - begins[cuts[:-1]]).max())
    powers, inverses = _powers(_BASE, longest), _powers(_BASE_INVERSE, longest)
    for low, high in zip(cuts[:-1], cuts[1:]):
        begin, end = begins[low], begins[high]
        at = starts[low:high] - begin
        codes = _CODES[data[begin:end]]
        codes *= powers[: end - begin]
        hashes[low:high] = np.add.reduceat(codes, at) * inverses[at]
    held = np.diff(np.searchsorted(starts, offsets))
    return np.repeat(np.arange(len(held)), held), mix(hashes)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring words, by first word."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for step in range(1, width):
        out *= _SEQUENCE
        out += words[step: step + count]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text of fewer than ``width`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    owner, words = word_hashes(texts)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    windows = sequence_hashes(words, width)
    sets = []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= width:
            sets.append(np.unique(windows[begin: end - width + 1]))
        else:
            sets.append(sequence_hashes(words[begin:end], max(1, int(end - begin))) ^ np.uint64(end - begin))
    return sets


def text_slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 23):
    """Cut a batch into pieces of at most ``most_bytes`` of text each (or one
    row, if its text is longer), so that work on a piece fits in memory."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
