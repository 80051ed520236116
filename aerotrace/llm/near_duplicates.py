"""Find groups of near-duplicate documents.

Texts are compared by their sets of five-word shingles, in five steps:

1.  Documents with equal sets form a class, and one stands for the class.
2.  Each set gets a similarity sketch.  In each round every shingle lands in one
    hashed place of the sketch with a value above all of earlier rounds, and a
    place keeps its least value.  Rounds go on until all places are filled, and
    the second half of the rounds fills one given place each, so all fill
    whatever the set's size.  Two sets agree in a place with a chance equal to
    their similarity.
3.  Bands of places become keys.  Sets that share a key are candidates and meet in the
    group of the smallest of them.  Near copies share most keys, so they meet in a few
    groups; texts that only chain together never meet.
4.  Within a group all pairs are compared exactly on full sets, by what sets a
    text apart from the group's majority, which for near copies is little.  Only
    as many links are returned as connect the same texts.  Large groups are split by
    number and size of their sets, and each pair of parts is a task of its own.
5.  The verified links' connected components are the result.

Bands have as many places as let a pair of just the wanted similarity share no key
with chance 2e-5 at most, and more similar pairs with less: 50 bands of 10 places for
0.85, 62 bands of 8 for 0.8.

Defined results: a text without words has no shingles and is linked with
nothing.  Rows that repeat a key share its result.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.components import connected_components
from aerotrace.llm.storage import broadcast_if_small, read_table
from aerotrace.llm.words import mix, shingle_sets, text_slices
from aerotrace.staging import keep

SKETCH_PLACES = 500
MOST_MISSED = 2e-5
PERCENT = 85
# A part of a group has about so many sets and shingles at most.
PART_SETS = 4000
PART_SHINGLES = 2_000_000

UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketch(items: np.ndarray, places: int) -> np.ndarray:
    """Sketch of a non-empty set of 64-bit hashes."""
    sketch = np.full(places, UNFILLED)
    first, rounds = 0, 2 * places
    while first < rounds and sketch.max() == UNFILLED:
        # Several rounds at once for small sets; later rounds change no filled place.
        end = places if first < places else rounds
        last = min(end, first + max(1, 2 * places // len(items)))
        number = np.arange(first, last, dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] ^ mix(number + np.uint64(1)))
        given = np.broadcast_to(number - np.uint64(places), hashed.shape)
        place = hashed % np.uint64(places) if first < places else given
        value = (number << np.uint64(48)) | (hashed >> np.uint64(16))
        np.minimum.at(sketch, place.ravel().astype(np.int64), value.ravel())
        first = last
    return sketch


def band_sizes(percent: int) -> tuple[int, int]:
    """How many bands of how many places find pairs of ``percent`` similarity."""
    for places in range(SKETCH_PLACES, 1, -1):
        bands = SKETCH_PLACES // places
        if (1 - (percent / 100) ** places) ** bands <= MOST_MISSED:
            return bands, places
    return SKETCH_PLACES, 1


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    rows = sketch.reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys ^ column)
    return keys.view(np.int64)


def describe_sets(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Per document: ``n_shingles``, ``set_key`` (equal for equal sets) and the
    ``bands`` of its sketch."""
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_shingles long, set_key binary, bands array<long>"
    bands, places = band_sizes(percent)

    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                sets = shingle_sets(part.column(text))
                totals = [[int(mix(items ^ np.uint64(salt)).sum()) for salt in (3, 5)] for items in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(key),
                    pa.array([len(items) for items in sets], pa.int64()),
                    pa.array([b"".join(total.to_bytes(8, "little") for total in pair) for pair in totals], pa.binary()),
                    pa.array([band_keys(similarity_sketch(items, bands * places), bands) if len(items) else None
                              for items in sets], pa.list_(pa.int64())),
                ], [key, "n_shingles", "set_key", "bands"])

    return docs.select(key, text).mapInArrow(describe, schema)


def connecting_links(sets: list[np.ndarray], percent: int, split: int = 0) -> list[tuple[int, int]]:
    """Pairs of positions with similarity of ``percent`` or more, as few as
    connect all that such pairs connect.

    With ``split``, only pairs of one position below it and one from it on.
    Sets are written as their difference from the majority set M, since
    |x ^ y| = |x ^ M| + |y ^ M| - 2 |(x ^ M) & (y ^ M)|.
    """
    count = len(sets)
    sizes = np.array([len(items) for items in sets])
    items, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), sizes)
    common = np.flatnonzero(np.bincount(number) * 2 > count)
    position = np.full(len(items), -1)
    position[common] = np.arange(len(common))
    has = np.zeros((count, len(common)), bool)
    shared = position[number] >= 0
    has[owner[shared], position[number[shared]]] = True
    lacking, lacks = np.nonzero(~has)
    owner = np.concatenate([owner[~shared], lacking])
    number = np.concatenate([number[~shared], common[lacks]])
    differences = np.bincount(owner, minlength=count)

    by_item = np.argsort(number, kind="stable")
    having = owner[by_item]
    begin = np.searchsorted(number[by_item], np.arange(len(items) + 1))
    by_owner = np.argsort(owner, kind="stable")
    number = number[by_owner]
    first = np.searchsorted(owner[by_owner], np.arange(count + 1))

    label, links = np.arange(count), []
    for one in range(count if not split else split):
        own = number[first[one]: first[one + 1]]
        both = [having[begin[item]: begin[item + 1]] for item in own]
        both = np.bincount(np.concatenate(both), minlength=count) if both else np.zeros(count, int)
        apart = differences[one] + differences - 2 * both
        union = (sizes[one] + sizes + apart) // 2
        linked = 100 * (union - apart) >= percent * union
        linked[: split or one + 1] = False
        for other in np.flatnonzero(linked & (label != label[one])):
            if label[other] != label[one]:
                links.append((one, int(other)))
                label[label == label[other]] = label[one]
    return links


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``node``, ``n_shingles`` and ``hub``: each set in the groups of the smallest sets that
    it shares a band with.  Any two sets that share a band have a group in common."""
    banded = classes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("held")).where("held > 1")
    return banded.join(shared, "band").groupBy("node", "hub").agg(F.max("n_shingles").alias("n_shingles"))


def verified_links(groups: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Exact links within each group of ``groups``, as ``candidate_groups`` gives them."""
    groups = keep(groups, "groups")
    parts = groups.groupBy("hub").agg(F.greatest(
        F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum("n_shingles") / PART_SHINGLES)).alias("parts"))
    place = F.struct("hub", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    # A set has no more groups than bands, so its text is read once for all of them.
    placed = keep(groups.join(parts, "hub").groupBy("node").agg(F.collect_list(place).alias("places")), "places")
    side = broadcast_if_small(placed)  # few documents resemble others

    def read_sets(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                items = [one.view(np.int64) for one in shingle_sets(part.column(text))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("places"), pa.array(items, pa.list_(pa.int64()))],
                    ["node", "places", "items"])

    sets = docs.select(F.col(key).alias("node"), text).join(side, "node").select("node", "places", text).mapInArrow(
        read_sets, "node long, places array<struct<hub:long,parts:long,part:long>>, items array<long>")
    # Part i meets part j in task (i, j), so each set goes to ``parts`` tasks.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("place.parts") - 1))
    paired = sets.select("node", "items", F.explode("places").alias("place")).select(
        "node", "items", "place", other.alias("other")).select(
        "place.hub", F.least("place.part", "other").alias("low"), F.greatest("place.part", "other").alias("high"),
        "place.part", "node", "items")

    def compare(block: pa.Table) -> pa.Table:
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        order = np.argsort(block["part"].to_numpy(), kind="stable")
        block = block.take(order)
        nodes = block["node"].to_numpy()
        items = block["items"].combine_chunks()
        values, offsets = items.values.to_numpy().view(np.uint64), items.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        split = int((block["part"].to_numpy() == low).sum()) if low != high else 0
        links = connecting_links(sets, percent, split) if low == high or 0 < split < len(sets) else []
        return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.int64()),
                         "b": pa.array([nodes[b] for _, b in links], pa.int64())})

    return paired.groupBy("hub", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                              percent: int = PERCENT) -> DataFrame:
    """``key`` (a long), ``n_shingles`` and ``component_id``: the smallest key that
    links of ``percent`` similarity or more lead to."""
    described = keep(describe_sets(docs, key, text, percent), "sets")
    classes = keep(described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(key).alias("node"), F.max("n_shingles").alias("n_shingles"), F.min_by("bands", key).alias("bands")), "classes")
    components = connected_components(verified_links(candidate_groups(classes), docs, key, text, percent))
    of_class = keep(classes.select("set_key", "node").join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")), "components")
    return described.select(key, "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one to keep of each."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_components(docs).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
