"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in Spark expression over the whole text, so a table
of any size is judged in one scan without a shuffle and without Python.

Defined results: a null or empty text has no words and all counts 0, and
fails.  Rows are judged one by one, so repeated rows get equal results.  All
input columns stay; a measure whose name clashes with an input column takes
its place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.storage import read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he this are or his from at which "
    "der die das und ist von mit den zu sich des auf für im dem nicht ein eine als auch "
    "le la les de des et en un une du est pour que qui dans par sur au avec pas "
    "el los las y del se por con para su al lo como más una"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails unless ``low <= measure <= high``; None is no bound."""

    measure: str
    low: float | None = None
    high: float | None = None


# The words must number ten, and copied passages may hold a fifth of them.
BASE_RULES = (Rule("n_words", low=10), Rule("repeat_share", high=0.2))

# Prose has few symbols and capital letters, some function words, words of
# ordinary length, and few words or lines said twice.
PROSE_RULES = (
    Rule("symbol_ratio", high=0.1),
    Rule("capitals_share", high=0.3),
    Rule("stop_word_ratio", low=0.02),
    Rule("stutter_ratio", high=0.2),
    Rule("mean_word_chars", low=2, high=15),
    Rule("repeat_line_ratio", high=0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often it is used,
    also inside lambdas."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a five-word window found twice or more.

    Most texts have no such window, which a hash set of the windows tells.
    Else the windows are sorted by hash, so equal ones are neighbours; their
    first words, in text order, tell how many words they cover together.
    """
    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.size(hashes) - WINDOW + 1)
        return F.transform(starts, lambda first, i: F.xxhash64(
            first, *(F.get(hashes, i + step) for step in range(1, WINDOW))))

    def found_again(ordered: Column) -> Column:
        same = lambda window, other: F.coalesce(F.get(ordered, other)["hash"] == window["hash"], F.lit(False))
        again = F.filter(ordered, lambda window, i: same(window, i - 1) | same(window, i + 1))
        return F.sort_array(F.transform(again, lambda window: window["start"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.least(F.lit(WINDOW), F.get(starts, i + 1) - start))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def counted(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(ordered, lambda windows: let(found_again(windows), covered)))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) >= WINDOW, let(hashes, lambda h: let(windows(h), counted))).otherwise(0)


def counts(text: Column) -> Column:
    """Struct of the plain counts of a text."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(F.struct(words.alias("words"), lines.alias("lines")), lambda part: F.struct(
        F.size(part["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(part["words"], "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(part["lines"]) - F.size(F.array_distinct(part["lines"]))).cast("long").alias("n_dup_lines"),
        repeated_words(part["words"]).cast("long").alias("n_repeat_words"),
        F.size(part["lines"]).cast("long").alias("n_lines"),
        F.size(F.filter(part["words"], lambda word: word.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter(part["words"], lambda word, i: word == F.get(part["words"], i - 1)))
        .cast("long").alias("n_stutters"),
        F.regexp_count(text, F.lit(CAPITAL)).cast("long").alias("n_capitals"),
    ))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_stop_words", "n_stutters", "n_capitals")


def measures(count: Column) -> dict[str, Column]:
    """What a rule can name: the counts, and ratios of them (0 for no words)."""
    per_word = lambda name: F.coalesce(F.try_divide(count[name], count["n_words"]), F.lit(0.0))
    return {name: count[name] for name in COUNTS} | {
        "repeat_share": per_word("n_repeat_words"),
        "symbol_ratio": per_word("n_symbols"),
        "capitals_share": F.coalesce(F.try_divide(count["n_capitals"], count["word_chars"]), F.lit(0.0)),
        # One more than counted, so that a short text may do without any.
        "stop_word_ratio": F.coalesce(F.try_divide(count["n_stop_words"] + 1, count["n_words"]), F.lit(0.0)),
        "stutter_ratio": per_word("n_stutters"),
        "mean_word_chars": per_word("word_chars"),
        "repeat_line_ratio": F.coalesce(F.try_divide(count["n_dup_lines"], count["n_lines"]), F.lit(0.0)),
    }


def passes(rules: tuple[Rule, ...], measure: dict[str, Column]) -> Column:
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= measure[rule.measure] >= rule.low
        if rule.high is not None:
            verdict &= measure[rule.measure] <= rule.high
    return verdict


def judge_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = PROSE_RULES,
    base_rules: tuple[Rule, ...] = BASE_RULES,
    text: str = "text",
) -> DataFrame:
    """Add the counts of ``text``, ``base_failed`` and ``kept``."""
    def verdicts(count: Column) -> Column:
        measure = measures(count)
        base = passes(base_rules, measure)
        return F.struct(*(count[name].alias(name) for name in COUNTS), (~base).alias("base_failed"),
                        (base & passes(rules, measure)).alias("kept"))

    judged = "quality rules verdict"
    frame = docs.withColumn(judged, let(counts(F.col(text)), verdicts))
    return frame.withColumns({name: F.col(judged)[name] for name in (*COUNTS, "base_failed", "kept")}).drop(judged)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: which texts read as prose."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).drop("text")
