"""Link documents whose sets of four-word shingles are alike, by an exact join.

Shingles are put in one order for all documents, that of their hashes.  Two sets alike
enough must then share a shingle among the first of each, the prefix.  A prefix may be
longer: with ``level - 1`` more shingles on both sides, ``level`` of them must be
shared.  So a document may leave out ``level - 1`` shingles of its longer prefix when it
looks for others, and still meets every document like it.

1.  Documents with equal sets form a class, and one stands for it.
2.  The first shingles of each set are counted over the corpus.  Those that no other set
    has there can find nothing and are left out.
3.  Each document picks the level at which the shingles it looks for lead to the fewest
    other documents, and leaves out the most frequent ones.  This keeps passages that
    many documents quote from bringing them all together.
4.  Documents that meet over a shingle are sent to a common bundle, named after the first
    document that looks for the shingle.  Bundles that share their first document are
    one, so near copies, which meet over many shingles, travel once or a few times.
5.  Within a bundle, documents that share ``level`` shingles of their prefixes are
    compared on full sets.  Only as many links are returned as connect the same
    documents.  Bundles are split by the size of their sets, and each pair of parts is a
    task of its own.
6.  Documents that links connect get the smallest key among them.

Defined results: a text with fewer than four words has one shingle, its whole sequence; a
text without words has none and is linked with nothing.  Every row is a document of its
own, also when rows repeat.  An empty table gives no rows.  Only the named columns are
read.
"""

from __future__ import annotations

from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.components import connected_components
from aerotrace.llm.storage import broadcast_if_small, read_table, without_keys
from aerotrace.llm.words import mix, shingle_sets, text_slices
from aerotrace.staging import keep

SHINGLE_WORDS = 4
PERCENT = 85
# Most shingles in a part of a bundle, unless a single document has more.
PART_SHINGLES = 1_000_000


def least_shared(size, percent: int):
    """Shingles that a set of ``size`` shares with any set alike enough; such a set has
    at least as many shingles itself."""
    return -(-percent * size // 100)


def shortest_prefix(size, percent: int):
    return size - least_shared(size, percent) + 1


def highest_level(size, percent: int):
    """The highest level that a document can pick: the shortest set like it must have
    been listed to that depth too."""
    return shortest_prefix(least_shared(size, percent), percent)


def listed_prefix(size, percent: int):
    """How many shingles of a set others can find."""
    return 2 * shortest_prefix(size, percent) - 1


def set_digest(items: np.ndarray) -> bytes:
    return b"".join(int(mix(items ^ np.uint64(salt)).sum()).to_bytes(8, "little") for salt in (3, 5))


def describe_sets(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Per document: ``n_shingles``, ``set_key`` (equal for equal sets), and its
    ``first`` shingles."""
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_shingles long, set_key binary, first array<long>"

    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                sets = shingle_sets(part.column(text), SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays([
                    part.column(key), pa.array([len(items) for items in sets], pa.int64()),
                    pa.array([set_digest(items) for items in sets], pa.binary()),
                    pa.array([items[:listed_prefix(len(items), percent)].view(np.int64) for items in sets],
                             pa.list_(pa.int64()))], [key, "n_shingles", "set_key", "first"])

    return docs.select(key, text).mapInArrow(describe, schema)


def choose_level(ranks: list[int], others: list[int], prefix: int, highest: int) -> int:
    """The lowest level with the fewest documents to meet: a longer prefix costs a few
    numbers, a document met costs sending and comparing whole sets.

    ``ranks`` (ascending) are the places of the set's shared shingles, and ``others`` how
    many other documents each leads to.  Level ``l`` looks at ``prefix + l - 1``
    shingles without the ``l - 1`` most frequent.
    """
    left_out, looked_for, met, place = [], [], 0, 0
    best, least = 1, None
    for level in range(1, highest + 1):
        while place < len(ranks) and ranks[place] < prefix + level - 1:
            rarer = heappushpop(left_out, others[place])
            heappush(looked_for, -rarer)
            met += rarer
            place += 1
        if level > 1 and looked_for:
            most = -heappop(looked_for)
            heappush(left_out, most)
            met -= most
        if least is None or met < least:
            best, least = level, met
        if not met:
            break
    return best


def look_for_others(shared: DataFrame, percent: int) -> DataFrame:
    """``shared`` has a row per document with its shared shingles.  Returns one per shingle:
    ``token``, ``node``, ``n_shingles``, the document's ``level``, the level from which its
    prefix holds the shingle (``depth``), and whether the document ``looks`` for it."""
    def look(batches):
        for batch in batches:
            nodes, sizes, held = (batch.column(name) for name in ("node", "n_shingles", "held"))
            columns = [[] for _ in range(5)]
            for size, entries in zip(sizes.to_pylist(), held.to_pylist()):
                entries = sorted((entry["rank"], entry["others"], entry["token"]) for entry in entries)
                prefix = shortest_prefix(size, percent)
                level = choose_level([e[0] for e in entries], [e[1] for e in entries], prefix,
                                     highest_level(size, percent))
                reached = sorted((e for e in entries if e[0] < prefix + level - 1), key=lambda e: (-e[1], e[2]))
                looked_for = {e[2] for e in reached[level - 1:]}
                columns[0].append(len(entries))
                columns[1] += [e[2] for e in entries]
                columns[2] += [level] * len(entries)
                columns[3] += [max(1, e[0] - prefix + 2) for e in entries]
                columns[4] += [e[2] in looked_for for e in entries]
            of = np.repeat(np.arange(len(nodes)), columns[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[1], pa.int64()), nodes.take(pa.array(of)), sizes.take(pa.array(of)),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.bool_())],
                ["token", "node", "n_shingles", "level", "depth", "looks"])

    return shared.mapInArrow(look, "token long, node long, n_shingles long, level long, depth long, looks boolean")


def bundle_documents(sets: DataFrame, percent: int) -> DataFrame:
    """Which documents of ``sets`` (``node``, ``n_shingles``, ``first``) to compare: rows
    of ``bundle``, ``node``, ``n_shingles`` and ``level``."""
    listed = sets.select("node", "n_shingles", F.posexplode("first").alias("rank", "token"))
    counts = listed.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    entry = F.struct("rank", (F.col("holders") - 1).alias("others"), "token")
    shared = listed.join(counts, "token").groupBy("node", "n_shingles").agg(F.collect_list(entry).alias("held"))
    found = keep(look_for_others(shared, percent), "shared-shingles")

    looking = found.where("looks").groupBy("token").agg(
        F.min("node").alias("bundle"), F.max("level").alias("deepest"),
        F.min("n_shingles").alias("shortest"), F.max("n_shingles").alias("longest"))
    alike = (F.col("depth") <= F.col("deepest")) & (100 * F.col("n_shingles") >= percent * F.col("shortest")) & (
        percent * F.col("n_shingles") <= 100 * F.col("longest"))
    return found.join(looking, "token").where(alike).select("bundle", "node", "n_shingles", "level").distinct()


def matching_links(sets: list[np.ndarray], levels: list[int], percent: int, split: int = 0) -> list[tuple[int, int]]:
    """Pairs of positions of sets alike enough, as few as connect all that such pairs
    connect.  With ``split``, only pairs of one position below it and one from it on."""
    sizes = np.array([len(items) for items in sets])
    prefixes = shortest_prefix(sizes, percent)
    items, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    first = np.cumsum(sizes) - sizes
    depth = np.maximum(np.arange(len(owner)) - first[owner] - prefixes[owner] + 2, 1)
    order = np.argsort(number, kind="stable")
    holder, holder_depth = owner[order], depth[order]
    begins = np.searchsorted(number[order], np.arange(len(items) + 1))

    def listed(own: np.ndarray) -> np.ndarray:
        """Places in ``holder`` of all that hold the items ``own``."""
        low, counts = begins[own], begins[own + 1] - begins[own]
        return np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)

    label, links = np.arange(len(sets)), []
    for one in range(split or len(sets)):
        own, level = number[first[one]: first[one] + sizes[one]], levels[one]
        places = listed(own[:prefixes[one] + level - 1])
        matches = np.bincount(holder[places[holder_depth[places] <= level]], minlength=len(sets))
        matches[: split or one + 1] = 0
        if not ((matches >= level) & (label != label[one])).any():
            continue
        both = np.bincount(holder[listed(own)], minlength=len(sets))
        alike = (matches >= level) & (100 * both >= percent * (sizes[one] + sizes - both))
        for other in np.flatnonzero(alike & (label != label[one])):
            if label[other] != label[one]:
                links.append((one, int(other)))
                label[label == label[other]] = label[one]
    return links


def compare_bundles(bundles: DataFrame, keys: DataFrame, docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """Links (``a``, ``b``) within each bundle.  ``keys`` has the ``key`` and ``set_key``
    of each node, by which its text is found again."""
    sizes = bundles.groupBy("bundle").agg(F.sum("n_shingles").alias("held"), F.count("*").alias("members"))
    parts = F.ceil(F.col("held") / PART_SHINGLES)
    placed = bundles.join(sizes.where("members > 1"), "bundle").select(
        "node", F.struct("bundle", "level", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).alias("part")).alias("place"))
    places = keep(placed.groupBy("node").agg(F.collect_list("place").alias("places")).join(keys, "node"), "bundles")
    schema = "node long, places array<struct<bundle: long, level: long, parts: long, part: long>>, items array<long>"

    def read_sets(batches):
        for batch in batches:
            for slice_ in text_slices(batch, text):
                sets = shingle_sets(slice_.column(text), SHINGLE_WORDS)
                # A row that repeats the key with another text is another document.
                own = [i for i, (items, digest) in enumerate(zip(sets, slice_.column("set_key").to_pylist()))
                       if set_digest(items) == digest]
                yield pa.RecordBatch.from_arrays(
                    [*(slice_.column(name).take(pa.array(own, pa.int64())) for name in ("node", "places")),
                     pa.array([sets[i].view(np.int64) for i in own], pa.list_(pa.int64()))], ["node", "places", "items"])

    texts = docs.select(key, text).join(broadcast_if_small(places), key).select("node", "places", "set_key", text)
    sets = texts.mapInArrow(read_sets, schema).select("node", "items", F.inline("places"))
    # Part i meets part j in task (i, j).
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "bundle", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "node", "level", "items")

    def compare(block: pa.Table) -> pa.Table:
        low, high = block["low"][0].as_py(), block["high"][0].as_py()
        nodes, part = block["node"].to_numpy(), block["part"].to_numpy()
        order = np.lexsort((nodes, part))
        order = order[np.append(True, np.diff(nodes[order]) != 0)]  # a text may have been found twice
        items = block["items"].combine_chunks()
        values, offsets = items.values.to_numpy().view(np.uint64), items.offsets.to_numpy()
        sets = [values[offsets[i]: offsets[i + 1]] for i in order]
        nodes, levels = nodes[order], block["level"].to_numpy()[order].tolist()
        split = int((part[order] == low).sum()) if low != high else 0
        links = matching_links(sets, levels, percent, split) if low == high or 0 < split < len(sets) else []
        return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.int64()),
                         "b": pa.array([nodes[b] for _, b in links], pa.int64())})

    return paired.groupBy("bundle", "low", "high").applyInArrow(compare, "a long, b long")


def linked_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the smallest key that links of
    ``percent`` similarity or more lead to."""
    described = keep(describe_sets(docs, key, text, percent).withColumn("row", F.monotonically_increasing_id()), "sets")
    classes = keep(described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("row").alias("node"), F.min(key).alias("least"), F.min_by(key, "row").alias("found_by")), "classes")
    repeated = described.join(classes.select(F.col("node").alias("row")), "row", "left_anti")
    bundles = keep(bundle_documents(
        without_keys(described, repeated, "row").withColumnRenamed("row", "node"), percent), "bundled")
    keys = classes.select("node", F.col("found_by").alias(key), "set_key")
    components = connected_components(compare_bundles(bundles, keys, docs, key, text, percent))

    joined = keep(classes.join(components, "node", "left").select(
        "set_key", "least", F.coalesce("component", "node").alias("component")), "joined")
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    of_class = joined.join(smallest, "component").select("set_key", "component_id")
    return described.select(key, "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that each document is linked with."""
    return linked_documents(read_table(spark, tables_dir, "documents"))
