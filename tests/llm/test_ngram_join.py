"""The shingle join against comparing all pairs."""

import random

import numpy as np
import pytest

from aerotrace.llm import ngram_join
from aerotrace.llm.ngram_join import choose_level, linked_documents, listed_prefix, matching_links, shortest_prefix
from tests.llm.rows import no_docs, odd_docs, prose


def shingles(text):
    words = (text or "").lower().split(" ")
    words = [word for word in words if word]
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def components(sets, percent):
    """The smallest position that links of any two sets lead to."""
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and label[i] != label[j] and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((label[i], label[j]))
                label = [low if old == high else old for old in label]
    return label


def edited(random_, words, edits):
    words = list(words)
    for _ in range(edits):
        words[random_.randrange(len(words))] = f"w{random_.randrange(10**9)}"
    return words


def made_up_corpus():
    """Chains of edits, short texts, and a passage that half of the texts quote."""
    random_ = random.Random(11)
    passage, texts = prose(77, 60).split(), []
    for group in range(25):
        words = [f"g{group}n{random_.randrange(5000)}" for _ in range(random_.choice([5, 9, 30, 120, 300]))]
        for _ in range(random_.choice([1, 2, 6, 12])):
            words = edited(random_, words, max(1, len(words) // 70))
            texts.append(" ".join([*words, *(passage if random_.random() < 0.5 else [])]))
    return [*texts, *texts[:5], "a b", "a b", "A B c", "a b c d", " ".join(passage), " ".join(edited(random_, passage, 1))]


@pytest.mark.parametrize("percent, part_shingles", [(85, 1_000_000), (85, 900), (60, 1_000_000)])
def test_links_equal_all_pairs(spark, monkeypatch, percent, part_shingles):
    monkeypatch.setattr(ngram_join, "PART_SHINGLES", part_shingles)
    texts = made_up_corpus()
    docs = spark.createDataFrame([(5 * i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"])
             for row in linked_documents(docs, percent=percent).collect()}
    sets = [shingles(text) for text in texts]
    expected = {5 * i: (len(sets[i]), 5 * label) for i, label in enumerate(components(sets, percent))}
    assert found == expected
    assert len({label for _, label in expected.values()}) < 0.7 * len(texts)


def test_any_levels_keep_all_links():
    random_ = random.Random(3)
    for _ in range(60):
        base = random_.sample(range(1 << 40), random_.choice([1, 6, 14, 80]))
        sets = [np.unique(np.array([x if random_.random() > 0.07 else random_.randrange(1 << 40) for x in base], np.uint64))
                for _ in range(12)]
        levels = [random_.randint(1, int(ngram_join.highest_level(len(one), 85))) for one in sets]
        label = list(range(12))
        for a, b in matching_links(sets, levels, 85):
            low, high = sorted((label[a], label[b]))
            label = [low if old == high else old for old in label]
        assert label == components([set(one.tolist()) for one in sets], 85)


def test_frequent_shingles_are_left_out():
    size = 400
    prefix, highest = shortest_prefix(size, 85), int(ngram_join.highest_level(size, 85))
    ranks = list(range(0, listed_prefix(size, 85), 5))
    level = choose_level(ranks, [10_000] * len(ranks), prefix, highest)
    assert sum(rank < prefix + level - 1 for rank in ranks) <= level - 1
    assert choose_level([], [], prefix, highest) == 1
    assert choose_level([0], [1], prefix, highest) == 2  # one shared shingle is not enough, so it is left out
    near_copy = list(range(listed_prefix(size, 85)))
    assert choose_level(near_copy, [1] * len(near_copy), prefix, highest) == 1


def test_odd_rows(spark):
    docs = odd_docs(spark).withColumnsRenamed({"source": "row", "lang": "n_shingles"})
    rows = linked_documents(docs.unionByName(docs.where("doc_id = 5").withColumn("doc_id", docs["doc_id"] * 0 + 7))).collect()
    found = {(row["doc_id"], row["n_shingles"]): row["component_id"] for row in rows}
    assert len(rows) == docs.count() + 1
    assert [found[i, 0] for i in range(3)] == [0, 1, 2]
    assert found[3, 1] == 3 and {found[key] for key in found if key[0] in (4, 5)} == {4}
    assert sorted(found[key] for key in found if key[0] == 7) == [4, 7]  # one key with two texts
    assert linked_documents(no_docs(spark)).count() == 0
