"""Find and redact secrets in text.

Three patterns name secrets by their form: an assignment to a password-like
name, a cloud access key and a long hexadecimal string.  Any other long string
without spaces is a candidate: a window slides over it, and the Shannon entropy
of the window, kept up to date by counts, tells random keys from words.  Each
character class has its own threshold, because a random string over few
characters has less entropy.  Where one of the three patterns covers a part of a
candidate, the rest is judged by itself, and so are the stretches between
separators if the whole doesn't look random.  An allow-list suppresses strings that
look random but are harmless; it never touches the three patterns.

Defined results: a null or empty text holds no secrets.  Rows are scanned one
by one, so repeated rows get equal results.  All input columns stay; ``spans``
takes the place of an input column of that name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerotrace.llm.storage import read_table
from aerotrace.llm.words import text_slices

KINDS = ("assign", "access", "hex", "entropy")
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ASSIGN_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
STRETCH = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)


@dataclass(frozen=True)
class CharacterClass:
    """Candidates made of ``characters`` only, with at least one of each of
    ``needs``; a window of ``entropy`` bits a character or more is random."""

    characters: re.Pattern
    needs: tuple[re.Pattern, ...]
    entropy: float


# The first class that fits a candidate judges it.  Plain words have no digits.
CLASSES = (
    CharacterClass(re.compile(r"[0-9A-Fa-f]+"), (re.compile(r"[0-9]"), re.compile(r"[A-Fa-f]")), 3.0),
    CharacterClass(re.compile(r"[A-Z0-9]+"), (re.compile(r"[0-9]"), re.compile(r"[A-Z]")), 3.6),
    # Words run together are as mixed as a key, but a number ends them at most.
    CharacterClass(re.compile(r"[a-z0-9]+"), (re.compile(r"[0-9][a-z]+[0-9]"),), 3.6),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]+"),
                   (re.compile(r"[0-9]"), re.compile(r"[a-z]"), re.compile(r"[A-Z]")), 3.8),
)

# Identifiers that are public by nature, and placeholders.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}"),
    re.compile(r"sha(1|256|384|512)-.+", re.IGNORECASE),
    re.compile(r".*(example|placeholder|changeme|xxxx|0123456789|abcdefgh).*", re.IGNORECASE),
    re.compile(r"/?[A-Za-z_]+[0-9]{0,4}(/[A-Za-z_]+[0-9]{0,4})+/?"),
)


def highest_entropy(string: str, window: int = WINDOW) -> float:
    """The most bits a character of any ``window`` neighbouring characters.

    One character enters and one leaves at each step, so only two terms of
    sum(n * log2(n)) change.
    """
    weigh = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts = Counter(string[:window])
    total = lowest = sum(weigh[n] for n in counts.values())
    for leaving, entering in zip(string, string[window:]):
        n = counts[leaving]
        total += weigh[n - 1] - weigh[n]
        counts[leaving] = n - 1
        n = counts[entering]
        total += weigh[n + 1] - weigh[n]
        counts[entering] = n + 1
        lowest = min(lowest, total)
    size = min(window, len(string))
    return math.log2(size) - lowest / size if size else 0.0


def looks_random(string: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> bool:
    for kind in CLASSES:
        if kind.characters.fullmatch(string):
            return (all(need.search(string) for need in kind.needs) and highest_entropy(string) >= kind.entropy
                    and not any(pattern.fullmatch(string) for pattern in allowed))
    return False


def random_spans(text: str, start: int, end: int, allowed: tuple[re.Pattern, ...]) -> list[tuple[int, int]]:
    """What looks random in a candidate: all of it, or stretches between separators."""
    string = text[start:end]
    if looks_random(string, allowed):
        return [(start, end)]
    stretches = [match.span() for match in STRETCH.finditer(string) if looks_random(match.group(), allowed)]
    if stretches and any(pattern.fullmatch(string) for pattern in allowed):
        return []
    return [(start + a, start + b) for a, b in stretches]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the spans cover, as spans that don't overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_secrets(text: str | None, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; positions count
    characters and ``end`` is exclusive."""
    if not text:
        return []
    found = []
    lowered = text.encode("utf-8", "surrogatepass").lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_VALUE]
    if "AKIA" in text:
        found += [(1, m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [(2, m.start(), m.end()) for m in HEX.finditer(text)]
    known, at = merged([(start, end) for _, start, end in found]), 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        # Both lists are in order, so each known span is passed once.
        while start < end:
            while at < len(known) and known[at][1] <= start:
                at += 1
            a, b = known[at] if at < len(known) and known[at][0] < end else (end, end)
            if a - start >= WINDOW:
                found += [(3, *span) for span in random_spans(text, start, a, allowed)]
            start = b
    return [(KINDS[kind], start, end) for kind, start, end in sorted(found, key=lambda span: (span[1], span[0]))]


def redact(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan_secrets(docs: DataFrame, text: str = "text", allowed: tuple[re.Pattern, ...] = ALLOWED,
                 mask: str | None = None) -> DataFrame:
    """Add ``spans``, the secrets of ``text``; with ``mask``, also replace them
    in the text by it."""
    kept = docs.drop("spans")
    schema = T.StructType([*kept.schema.fields, T.StructField("spans", T.ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                texts = part.column(text).to_pylist()
                found = [find_secrets(one, allowed) for one in texts]
                columns = dict(zip(part.schema.names, part.columns))
                if mask is not None and any(found):
                    columns[text] = pa.array([redact(one, spans, mask) if spans else one
                                              for one, spans in zip(texts, found)], part.schema.field(text).type)
                spans = [[dict(zip(("kind", "start", "end"), span)) for span in one] for one in found]
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(spans, kind)], [*columns, "spans"])

    return kept.mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and where all of them lie."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("spans")
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"], span["end"])), ",")
    named = F.filter(found, lambda span: span["kind"] != "entropy")
    return scan_secrets(docs).select(
        "doc_id",
        *(F.size(F.filter(found, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
          for kind in ("assign", "access", "hex")),
        F.sha2(joined(named), 256).alias("base_sha256"),
        joined(found).alias("spans"),
    )
