"""Small made-up corpora for the tests."""

import random

WORDS = ("the of and to in is that for river stone light house green walk early morning paper table "
         "window garden story number music winter summer little great under over between").split()


def prose(seed: int, words: int = 120) -> str:
    random_ = random.Random(seed)
    return " ".join(random_.choice(WORDS) for _ in range(words))


def odd_docs(spark, extra: str = ""):
    """Null, empty, blank, one-word, repeated, very long and non-English texts."""
    texts = [None, "", " \t\n", "word", prose(1), prose(1), "x" * 300_000, prose(2, 60_000), "Ünïcödé £ 🙂 " * 9,
             prose(3) + "\x1c\x85  end"]
    rows = [(number, text, None, "here", None) for number, text in enumerate(texts)]
    return spark.createDataFrame(
        [*rows, rows[4]], "doc_id bigint, text string, lang string, source string, n_chars bigint")


def no_docs(spark):
    return odd_docs(spark).limit(0)
