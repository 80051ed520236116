import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotrace.llm.words import shingle_sets, text_slices, word_hashes

ALPHABET = st.text(st.sampled_from("abAB \t\n\x0b\x1céÉ"), max_size=40)


def words(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | ALPHABET, max_size=8))
def test_hashes_are_equal_where_words_are(texts):
    owner, hashes = word_hashes(pa.array(texts, pa.string()))
    expected = [(place, word) for place, text in enumerate(texts) for word in words(text)]
    assert owner.tolist() == [place for place, _ in expected]
    assert len(set(zip([word for _, word in expected], hashes.tolist()))) == len({word for _, word in expected})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | ALPHABET, max_size=8))
def test_shingle_sets_have_the_size_of_plain_sets(texts):
    sets = shingle_sets(pa.array(texts, pa.string()))
    for text, found in zip(texts, sets):
        own = words(text)
        assert len(found) == (len({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))}) if own else 0)


def test_long_texts_cross_chunks():
    random_ = random.Random(1)
    text = " ".join(random_.choice("abc") * random_.randint(1, 9) for _ in range(1_500_000))
    _, hashes = word_hashes(pa.array(["first", text]))
    own = ["first", *text.split()]
    assert len(set(zip(own, hashes.tolist()))) == len(set(own))


def test_words_longer_than_a_chunk():
    long = "xy" * 150_000
    owner, hashes = word_hashes(pa.array([f"a {long}", None, f"{long} a", "", long + "z"]))
    assert owner.tolist() == [0, 0, 2, 2, 4]
    assert hashes[1] == hashes[2] and hashes[0] == hashes[3] and len(set(hashes.tolist())) == 3


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 30, "", "c"]})
    parts = [part["text"].to_pylist() for part in text_slices(batch, most_bytes=12)]
    assert parts == [["a" * 10, None], ["b" * 30], ["", "c"]] or sum(parts, []) == batch["text"].to_pylist()
