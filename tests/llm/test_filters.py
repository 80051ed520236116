"""Quality rules, the quality model, secrets and benchmark leaks."""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerotrace.llm.decontamination import leaked_items
from aerotrace.llm.quality_model import BYTE_GROUPS, isotonic, score_quality, text_statistics
from aerotrace.llm.quality_rules import judge_quality
from aerotrace.llm.secret_scan import find_secrets, highest_entropy, scan_secrets
from tests.llm.rows import no_docs, odd_docs, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + step for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for step in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered))


def test_rules_count_as_plain_python_does(spark):
    texts = ["a b c d e f a b c d e g", "x\nx\n\n \nx ", "one two " * 30, "# * $% <tag> | &amp;", prose(5)]
    more = spark.createDataFrame([(100 + i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    judged = judge_quality(odd_docs(spark).select("doc_id", "text").unionByName(more))
    for row in judged.collect():
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == plain_counts(row.text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_rules_keep_prose_and_reject_junk(spark):
    junk = ["BUY NOW!! " + " ".join(word.upper() for word in prose(1).split()),
            " ".join(word + "$$$" for word in prose(2).split()),
            " | ".join(prose(3).split()), " ".join(f"{word} {word}" for word in prose(4).split())]
    docs = [(prose(seed), True) for seed in range(20)] + [(text, False) for text in junk]
    judged = judge_quality(spark.createDataFrame(docs, "text string, good boolean"))
    assert judged.where("kept <> good").count() == 0


def test_rules_replace_columns_of_their_names(spark):
    docs = odd_docs(spark).withColumns({"kept": F.lit("old"), "words": F.lit(1)})
    judged = judge_quality(docs)
    assert dict(judged.dtypes)["kept"] == "boolean" and judged.count() == docs.count()
    assert judge_quality(no_docs(spark)).count() == 0


# Made-up credentials, for the tests only.
KEY = "AKIA" + "Q7" * 8
RANDOM = "q8Zr1LmX0vT5nWc9KdYb3HsP"


def test_secrets_by_form():
    text = f'Password: "hunter2hunter2" and {KEY} or {"0af3" * 5}; secret: token: abcdefghijklmnop'
    assert [(kind, text[start:end]) for kind, start, end in find_secrets(text)] == [
        ("assign", 'Password: "hunter2hunter2'), ("access", KEY), ("hex", "0af3" * 5)]
    assert find_secrets("ſecret = abcdefghijklmnop") == []  # only ASCII letters match in either case


def test_entropy_finds_keys_and_spares_words():
    assert [kind for kind, *_ in find_secrets(f"use {RANDOM} now")] == ["entropy"]
    harmless = ["incomprehensibilities/electroencephalograph", "123e4567-e89b-12d3-a456-4266141740ab", "a" * 50,
                "EXAMPLE" + RANDOM, "https://example.org/one2/three4/five6"]
    for text in harmless:
        assert not [span for span in find_secrets(text) if span[0] == "entropy"], text


def test_entropy_finds_keys_without_capitals():
    random = np.random.default_rng(5)
    keys = ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), 32)) for _ in range(200)]
    for wrap in ("use {} now", "id={}", "/files/{}/raw"):
        texts = [wrap.format(key) for key in keys]
        found = [[text[start:end] for _, start, end in find_secrets(text)] for text in texts]
        assert sum(spans == [key] for spans, key in zip(found, keys)) > 190
    for text in ("wintermorningriverstone2024", "sha256-" + RANDOM * 2, "one-long-title-of-2024-and-7-more-words"):
        assert find_secrets(text) == [], text


def test_a_long_list_of_checksums_is_scanned_once():
    sums = [hashlib.sha1(str(number).encode()).hexdigest() for number in range(100_000)]
    started = time.monotonic()
    assert len(find_secrets("\n".join(sums))) == len(sums)
    assert time.monotonic() - started < 60


def test_entropy_judges_what_named_secrets_leave():
    for between in "=/":
        text = f"{KEY[:20].lower()} {KEY}{between}{RANDOM} end"
        spans = find_secrets(text)
        assert [kind for kind, *_ in spans] == ["access", "entropy"]
        assert text[spans[1][1]: spans[1][2]] == between + RANDOM


def test_entropy_by_counts_equals_entropy_by_definition():
    random = np.random.default_rng(3)
    for _ in range(50):
        text = "".join(random.choice(list("abcdefgh"), 60))
        shares = [[count / 20 for count in Counter(text[i:i + 20]).values()] for i in range(41)]
        assert highest_entropy(text) == pytest.approx(max(-sum(p * np.log2(p) for p in own) for own in shares))


def test_masking_keeps_all_else(spark):
    docs = odd_docs(spark).unionByName(spark.createDataFrame(
        [(50, f"é {KEY}, {KEY}!", None, None, None)], odd_docs(spark).schema))
    masked = {row.doc_id: row for row in scan_secrets(docs, mask="[secret]").collect()}
    assert masked[50].text == "é [secret], [secret]!" and len(masked[50].spans) == 2
    assert masked[50].spans[0].start == 2
    for row in docs.where("doc_id < 50").collect():
        assert masked[row.doc_id].text == row.text and masked[row.doc_id].spans == []
    assert scan_secrets(no_docs(spark)).count() == 0


def test_leaks_equal_brute_force(spark):
    items = {1: prose(100, 20), 2: prose(101, 40), 3: prose(102, 90), 4: "", 5: None, 6: "two words", 7: prose(100, 20)}
    half = " ".join(items[2].split()[:20])
    edited = items[3].split()
    edited[10] = edited[60] = "changed"
    texts = {1: prose(1, 3000) + " " + items[1] + " " + prose(2, 3000), 2: prose(3) + " " + half, 3: " ".join(edited),
             4: items[2].upper(), 5: prose(4, 5000), 6: None, 7: "", 8: "Two\twords", 9: "two words more"}

    def shingles(text):
        own = (text or "").lower().split()
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4)) if own}

    expected = {}
    for doc, text in texts.items():
        for item, passage in items.items():
            own = shingles(passage)
            if own and len(own & shingles(text)) >= 0.8 * len(own):
                expected[doc, item] = len(own & shingles(text)) / len(own)
    found = leaked_items(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"),
                         spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert {(row.doc_id, row.item_id): row.containment for row in found.collect()} == expected
    assert {(1, 1), (1, 7), (3, 3), (4, 2), (8, 6)} == set(expected)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert leaked_items(odd_docs(spark), benchmark).count() == 0
    assert leaked_items(no_docs(spark), spark.createDataFrame([(1, prose(1))], benchmark.schema)).count() == 0


def test_isotonic():
    assert isotonic(np.array([1, 3, 2, 2, 5.0]), np.ones(5)).tolist() == pytest.approx([1, 7 / 3, 7 / 3, 7 / 3, 5])


def test_repetition_counts_wherever_it_starts():
    clean = " ".join(f"word{number}" for number in range(200))
    shares = text_statistics(pa.array([clean, clean + " again" * 800]))[:, len(BYTE_GROUPS) + 2]
    assert shares.tolist() == pytest.approx([1, 204 / 1000])


def test_quality_model_on_rows_it_never_saw(spark):
    good = [(number, prose(number)) for number in range(300)]
    bad = [(number, " ".join(word + "##" for word in prose(number).split())) for number in range(300, 600)]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 300, 1).otherwise(0).alias("quality"))
    odd = odd_docs(spark).select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    scores = score_quality(docs.unionByName(odd), labels)
    held = [row for row in scores.collect() if row.held_out and row.doc_id < 600]
    assert len(held) > 60 and all((row.score >= 0.3) == (row.doc_id < 300) for row in held)
    assert scores.where("score is null or score < 0 or score > 1").count() == 0 and scores.count() == 611
    unlabelled = score_quality(odd_docs(spark), labels.limit(0)).collect()
    assert len(unlabelled) == 11 and {row.score for row in unlabelled} == {0.5}


def test_quality_model_ignores_held_out_labels(spark):
    docs = spark.createDataFrame(
        [(n, prose(n) if n % 2 else "##" + prose(n)) for n in range(200)], "doc_id bigint, text string")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    wrong = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    one, other = ({row.doc_id: row.score for row in score_quality(docs, given).collect()}
                  for given in (labels, wrong))
    assert one == pytest.approx(other, abs=1e-6)


def test_quality_model_with_uneven_and_contradictory_labels(spark):
    docs = spark.createDataFrame(
        [(n, prose(n) if n % 2 else "##" + prose(n)) for n in range(200)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    calibrating = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    one_sided = labels.where(~calibrating | (F.col("quality") == 1))
    scores = {row.doc_id: row.score for row in score_quality(docs, one_sided).collect()}
    assert min(scores[n] for n in range(1, 200, 2)) > max(scores[n] for n in range(0, 200, 2))
    # A document labelled both ways teaches nothing.
    torn = labels.where("doc_id < 40")
    both = labels.unionByName(torn.withColumn("quality", 1 - F.col("quality")))
    one, other = ({row.doc_id: row.score for row in score_quality(docs, given).collect()}
                  for given in (labels.where("doc_id >= 40"), both))
    assert one == pytest.approx(other, abs=1e-6)
