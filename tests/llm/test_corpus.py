"""Near duplicates, language scores, shards, packing, archives, main text and the
pipeline."""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotrace.llm import near_duplicates
from aerotrace.llm.components import connected_components
from aerotrace.llm.language_model import BACKOFF, Grams, corpus_scores, first_counts, range_totals
from aerotrace.llm.main_text import main_texts, read_page
from aerotrace.llm.near_duplicates import connecting_links, near_duplicate_components, similarity_sketch
from aerotrace.llm.packing import ByteTokenizer, cut_documents, fill_sequences, piece_lengths, read_tokenizer
from aerotrace.llm.shards import write_shards
from aerotrace.llm.warc import read_archives, write_archives
from aerotrace.llm.words import word_hashes
from tests.llm.rows import no_docs, odd_docs, prose


def components(links, nodes):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    random_ = random.Random(1)
    links = [(n, n + 1) for n in range(100, 160)] + [(200, n) for n in range(201, 240)] + [
        (random_.randrange(300, 400), random_.randrange(300, 400)) for _ in range(60)] + [(7, 7)]
    found = {row.node: row.component for row in
             connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = components(links, {node for link in links for node in link})
    assert found == {node: least for node, least in expected.items() if node != least}


def test_sketches_agree_as_often_as_sets_do():
    random_ = np.random.default_rng(1)
    for size, shared in ((5, 4), (60, 45), (3000, 2000)):
        items = random_.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        agree = [np.mean(similarity_sketch(np.unique(items[:size]) ^ salt, 500) ==
                         similarity_sketch(np.unique(items[size - shared: 2 * size - shared]) ^ salt, 500))
                 for salt in random_.integers(0, 1 << 63, 20, dtype=np.uint64)]
        assert np.mean(agree) == pytest.approx(shared / (2 * size - shared), abs=0.05)


def near_copies(seed, copies, words=120, changes=4):
    random_ = random.Random(seed)
    own = prose(seed, words).split()
    for _ in range(copies):
        text = own.copy()
        for _ in range(random_.randrange(changes + 1)):
            text[random_.randrange(words)] = f"new{random_.random()}"
        yield " ".join(text)


def linked(texts, percent=85):
    """Components by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        own = (text or "").lower().split()
        sets[key] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return components(links, sets), {key: len(own) for key, own in sets.items()}


@pytest.mark.parametrize("sets, shingles", [(4000, 2_000_000), (15, 2_000_000), (4000, 2000)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, sets, shingles):
    """Also with groups that are split for their many or their long texts."""
    monkeypatch.setattr(near_duplicates, "PART_SETS", sets)
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", shingles)
    texts = [text for seed in range(4) for text in near_copies(seed, 60)] + [prose(n) for n in range(50, 80)]
    texts += [None, "", "one", "one", "One\ttwo", texts[5]]
    texts = dict(enumerate(texts))
    expected, sizes = linked(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = near_duplicate_components(docs).collect()
    assert {row.doc_id: row.component_id for row in found} == expected
    assert {row.doc_id: row.n_shingles for row in found} == sizes
    assert 40 < len(set(expected.values())) < len(texts) - 60


def test_chained_texts_are_not_all_compared(spark):
    """Each text shares 81% with the next one, so bands chain all 200."""
    texts = {n: " ".join(f"w{n * 12 + i}" for i in range(120)) for n in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    sets = near_duplicates.describe_sets(docs, "doc_id", "text", 85).withColumnRenamed("doc_id", "node")
    groups = near_duplicates.candidate_groups(sets).groupBy("hub").count().collect()
    assert len(groups) > 50
    assert sum(row["count"] * (row["count"] - 1) // 2 for row in groups) < 200 * 199 / 2 / 10
    assert {row.component_id for row in near_duplicate_components(docs).collect()} == set(texts)


def test_near_duplicates_from_a_lower_similarity(spark):
    """Two far changes in 120 words leave a similarity of 0.84."""
    texts = {}
    for seed in range(40):
        words = prose(seed).split()
        texts[2 * seed] = " ".join(words)
        words[30] = words[80] = "changed"
        texts[2 * seed + 1] = " ".join(words)
    docs = spark.createDataFrame([(key, text, None, None, None) for key, text in texts.items()], odd_docs(spark).schema)
    assert linked(texts)[0] == {key: key for key in texts}
    found = {row.doc_id: row.component_id for row in near_duplicate_components(docs, percent=80).collect()}
    assert found == linked(texts, 80)[0] == {key: key - key % 2 for key in texts}
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {row.doc_id for row in left.collect()} == set(range(0, 80, 2))


def test_connecting_links_across_a_split():
    random_ = np.random.default_rng(2)
    base = random_.integers(0, 1 << 63, 40, dtype=np.uint64)
    others = lambda: random_.integers(0, 1 << 63, random_.integers(0, 4), dtype=np.uint64)
    sets = [np.unique(np.concatenate([random_.permutation(base)[:random_.integers(33, 41)], others()]))
            for _ in range(40)]
    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
    every = [(a, b) for a in range(40) for b in range(40) if a < b and alike(sets[a], sets[b])]
    assert components(connecting_links(sets, 85), range(40)) == components(every, range(40))
    across = [(a, b) for a, b in every if a < 18 <= b]
    assert components(connecting_links(sets, 85, 18), range(40)) == components(across, range(40))


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_docs(spark).withColumns({"set_key": F.lit(1), "bands": F.lit(2), "node": F.lit(3)})
    found = {row.doc_id: row.component_id for row in near_duplicate_components(docs).collect()}
    assert found[5] == 4 and all(found[key] == key for key in found if key != 5)
    assert near_duplicate_components(no_docs(spark)).count() == 0


def test_language_scores_by_definition(spark):
    texts = {n: prose(n, 5 + 7 * n) for n in range(30)} | {90: None, 91: "", 92: "unheard of", 93: prose(3, 26)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    own = {key: (text or "").lower().split() for key, text in texts.items()}
    grams = lambda words: Counter(
        tuple(words[end - size: end]) for size in (1, 2, 3) for end in range(size, len(words) + 1))
    corpus = sum(map(grams, own.values()), Counter())
    found = {row.doc_id: row for row in corpus_scores(docs, block_bytes=3000).collect()}
    for key, words in own.items():
        others = corpus - grams(words)
        other_words = sum(map(len, own.values())) - len(words)
        total = 0
        for end in range(1, len(words) + 1):
            longest = min(3, end)
            seen = next((size for size in range(longest, 0, -1) if others[tuple(words[end - size: end])]), 0)
            gram = tuple(words[end - seen: end])
            score = others[gram] / others[gram[:-1]] if seen > 1 else (others[gram] if seen else BACKOFF) / other_words
            total += math.log(score * BACKOFF ** (longest - max(seen, 1)))
        assert found[key].n_words == len(words)
        assert found[key].score == (pytest.approx(total / len(words)) if words else None)
    assert corpus_scores(odd_docs(spark)).count() == 11 and corpus_scores(no_docs(spark)).count() == 0


def test_ngrams_of_a_document_itself_are_not_found_elsewhere():
    texts = ["a b a b a b", None, "b a b c", "", "c c c c", "a b a b a b", "d", "d d"]
    block = pa.table({"text": texts, "block": [3] * len(texts)})
    counts = first_counts(block, "text", 2, 5)
    totals = pa.concat_tables(range_totals(counts.slice(row, 1)) for row in range(len(counts)))
    own = [(text or "").split() for text in texts]
    for size in (1, 2):
        grams = [Counter(zip(*(words[step:] for step in range(size)))) for words in own]
        corpus = sum(grams, Counter())
        expected = [corpus[gram] - held[gram] if len(gram) == size else 0 for words, held in zip(own, grams)
                    for end in range(1, len(words) + 1) for gram in [tuple(words[max(0, end - size): end])]]
        assert Grams(*word_hashes(block["text"]), size).elsewhere(totals).tolist() == expected


def test_language_scores_of_repeated_and_missing_ids(spark):
    rows = [(5, "a b a b"), (5, "a b a b"), (None, "a b a b"), (None, None), (6, "c c c")]
    found = corpus_scores(spark.createDataFrame(rows, "doc_id bigint, text string"), block_bytes=8).collect()
    scores = {(row.doc_id, row.n_words): row.score for row in found}
    assert sorted((row.doc_id or 0, row.n_words) for row in found) == [(0, 0), (0, 4), (5, 4), (5, 4), (6, 3)]
    assert scores[None, 0] is None and scores[None, 4] == pytest.approx(scores[5, 4])


def test_shards_hold_every_row_once(spark, scratch):
    docs = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("é"), F.col("id").cast("int")).alias("text"))
    whole = odd_docs(spark).select("doc_id", "text").unionByName(docs)
    written = write_shards(whole, f"{scratch}/a", 7, bucket_bytes=50_000).toPandas()
    assert Counter(zip(written.doc_id, written.text.isna())) == Counter(
        (row.doc_id, row.text is None) for row in whole.collect())
    sizes = written.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in written.groupby("shard"))
    assert abs(np.corrcoef(written.doc_id, written.shard * 1000 + written.slot)[0, 1]) < 0.1
    again = write_shards(docs.repartition(5), f"{scratch}/b", 7, bucket_bytes=50_000).toPandas()
    first = write_shards(docs, f"{scratch}/c", 7, bucket_bytes=50_000).toPandas()
    assert set(zip(again.doc_id, again.shard, again.slot)) == set(zip(first.doc_id, first.shard, first.slot))
    assert write_shards(no_docs(spark), f"{scratch}/d", 7).count() == 0
    # Rows that differ in another column only, and names that the job uses itself.
    same = spark.range(200).select(F.lit(1).alias("doc_id"), F.lit("one").alias("text"), F.col("id").alias("bucket"),
                                   F.lit(0).alias("key"), F.lit(0).alias("first"))
    places = [{(row.bucket, row.shard, row.slot) for row in write_shards(rows, f"{scratch}/{name}", 3).collect()}
              for name, rows in (("e", same), ("f", same.repartition(7)))]
    assert places[0] == places[1] and len(places[0]) == 200


def test_piece_lengths_fill_sequences():
    for tokens in range(1, 3000):
        lengths = piece_lengths(tokens, 1024)
        assert sum(lengths) == tokens and all(1024 // (1024 // length) == length for length in lengths)
        assert len(lengths) <= tokens // 1024 + 6


def test_tokenizer_equals_the_reference_library():
    from tokenizers import Tokenizer

    definition = read_tokenizer()
    plain = Tokenizer.from_str(definition)
    own = ByteTokenizer(definition)
    random_ = random.Random(4)
    assert np.frombuffer(own.encode("<|endoftext|>"), "<u4").tolist() == [50256]
    texts = ["", "<|endoftext|> a", "one  <|endoftext|><|endoftext|>\n two<|endoftext", "  it's\n\n fine ", prose(1), *(
        "".join(random_.choices(" \n\tab'sé1.\x1c🙂", k=50)) for _ in range(300))]
    long = prose(9, 400_000)
    spaces = "one" + " \n" * 1_000_000 + "two <|endoftext|>"
    for text in (*texts, long[:1_200_000], spaces):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_pieces_rebuild_every_document(spark):
    docs = odd_docs(spark).where("doc_id <> 4").unionByName(spark.createDataFrame(
        [(100 + n, prose(n, 40 * n), None, None, None) for n in range(40)], odd_docs(spark).schema))
    packed = fill_sequences(cut_documents(docs.withColumn("start", F.lit(1)), read_tokenizer())).toPandas()
    encode = ByteTokenizer(read_tokenizer()).encode
    for row in docs.collect():
        pieces = packed[packed.doc_id == row.doc_id].sort_values("start")
        assert b"".join(pieces.ids) == encode(row.text or "") + b"\0\0\0\0"
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
    padding = 0
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 1024
        padding += 1024 - sequence.length.sum()
    assert padding < 0.03 * packed.length.sum()
    assert fill_sequences(cut_documents(no_docs(spark), read_tokenizer())).count() == 0


def test_archives_give_pages_back(spark, scratch):
    bodies = ["<p>one</p>", "", None, "<p>one</p>", "é" * 5000, "", *(prose(n, 300) for n in range(40))]
    pages = [(number, f"http://site.example/{number} x\r\n", body) for number, body in enumerate(bodies)]
    pages += [pages[7], (1 << 40, None, "<p>one</p>")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    manifest = write_archives(frame, f"{scratch}/a", range_bytes=20_000, file_bytes=4_000)
    assert manifest.count() > 5 and not [name for name in os.listdir(f"{scratch}/a") if name.endswith(".tmp")]
    latest, payload = {}, {}
    for page, _, body in pages:
        payload[page] = (body or "").encode()
        latest[payload[page]] = max(page, latest.get(payload[page], 0))
    found = read_archives(spark, f"{scratch}/a").collect()
    assert Counter(row.page_id for row in found) == Counter(page for page, *_ in pages)
    for row in found:
        own = payload[row.page_id]
        assert row.payload_bytes == len(own)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(own).digest()).decode()
        first = latest[own] == row.page_id
        assert (row.record_type, row.refers_to) == (("response", None) if first else ("revisit", latest[own]))
        assert row.payload == (own if first else None)
    again = write_archives(frame.repartition(3), f"{scratch}/b", range_bytes=20_000, file_bytes=4_000)
    assert sorted(again.collect()) == sorted(manifest.collect())
    write_archives(frame.limit(0), f"{scratch}/c")
    assert read_archives(spark, f"{scratch}/c").count() == 0


def test_archives_of_pages_without_ids(spark, scratch):
    pages = [(None, "http://a.example/", "<p>one</p>"), (None, None, "<p>two</p>"), (7, None, "<p>one</p>"), (None, None, None)]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/a")
    found = {(row.page_id, row.payload_bytes, row.record_type, row.refers_to)
             for row in read_archives(spark, f"{scratch}/a").collect()}
    assert found == {(None, 10, "revisit", 7), (None, 10, "response", None), (7, 10, "response", None),
                     (None, 0, "response", None)}


def test_archives_split_clustered_ids(spark, scratch):
    """One far id must not put all others into one range."""
    ids = [-5, *range(100), 10 ** 12]
    pages = spark.createDataFrame([(n, None, prose(n, 100)) for n in ids], "page_id bigint, url string, html string")
    manifest = write_archives(pages, f"{scratch}/a", range_bytes=5_000).collect()
    assert len(manifest) > 8 and max(row.records for row in manifest) < 20
    assert sorted(row.page_id for row in read_archives(spark, f"{scratch}/a").collect()) == ids


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header class="site-header"><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a><li>About</ul></nav>
<div class="cookie-notice">We use cookies</div><div class="x1">{promo}</div>
<{tag}><header><h2>Tit&eacute;l {title}</h2></header><p><b>First</b> par&amp;t<br>{body}<p>un<i>broken</i> word
<aside>See also</aside><script>var t = "</p>";</script><form>Sign up</form>
<section id="comments"><p>Nice!</p></section></{tag}><footer>&copy; all</footer>"""


def test_main_text_of_made_up_pages(spark):
    page = lambda n: PAGE.format(
        tag="article" if n % 2 else "div", title=prose(n, 3), body=prose(n), promo="Join our club")
    pages = [(n, f"http://{'big' if n < 40 else 'small'}.example/{n}", page(n)) for n in range(43)]
    pages += [(90, None, None), (91, "x", ""), (92, "x", "no markup &lt;here"), (93, "x", "<p>cut <b"),
              (94, "x", "<div>" * 3000)]
    found = {row.page_id: row.text for row in main_texts(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    for number in range(43):
        article = f"First par&t {prose(number)} unbroken word"
        # Without a marked article a page's title counts as its frame.
        before = f"Titél {prose(number, 3)} " if number % 2 else ""
        assert found[number] == before + article
    assert (found[90], found[91], found[92], found[93], found[94]) == ("", "", "no markup <here", "cut", "")


def test_style_tree_alone_removes_frames(spark):
    """No name tells these made-up branches apart, and all their words change."""
    def page(n):
        links = "".join(f"<li>{prose(n * 9 + i, 1)}" for i in range(5))
        parts = "".join(f"<p>{prose(n * 7 + i, 20)}</p>" for i in range(1 + n % 6))
        return (f'<div class="a"><ul>{links}</ul></div><div class="b">{prose(n + 500, 4)}</div>'
                f'<div class="c"><div class="d">{prose(n, 3)}</div>{parts}</div><div class="e">{prose(n + 900, 5)}</div>')

    # The second host has a single page, so it depends on what others show.
    pages = [(n, f"http://{'one' if n == 30 else 'many'}.example/{n}", page(n)) for n in range(31)]
    found = {row.page_id: row.text for row in main_texts(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {n: " ".join([prose(n, 3), *(prose(n * 7 + i, 20) for i in range(1 + n % 6))]) for n in range(31)}


def test_lone_pages_keep_all_branches(spark):
    pages = [(1, "http://one.example", "<div>alpha beta</div><div>gamma</div>")]
    assert main_texts(spark.createDataFrame(pages, "page_id bigint, url string, html string")).first().text == "alpha beta gamma"


@pytest.mark.parametrize("before, after", [
    ('<body class="single no-sidebar">', "</body>"),
    ('<body><div class="content with-sidebar">', "</div></body>"),
    ('<body><form action="./"><div class="has-header">', "</div></form></body>"),
])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_are_not_noise(before, after, tag):
    parts = (f'<nav>Home</nav><{tag} class="post share-enabled"><p>{prose(1)}</p></{tag}>'
             '<div class="sidebar">Popular</div><form>Sign up</form>')
    blocks, _ = read_page(f"<html>{before}{parts}{after}</html>")
    assert [block["text"] for block in blocks if block["main"]] == [prose(1)]


def test_marked_article_beside_long_noise():
    article, teaser = prose(1, 50), prose(2, 10)
    inside = f'<div class="with-sidebar"><article>{article}</article></div><nav>{prose(3, 200)}</nav>'
    beside = f'<div><p>{article}</p></div><div class="related"><article>{teaser}</article></div>'
    for page in (inside, beside):
        assert [block["text"] for block in read_page(page)[0] if block["main"]] == [article]


def test_pipeline_stages_take_effect(spark, scratch):
    leak = prose(500, 40)
    secret = "token = " + "a1b2c3d4" * 4  # made up
    texts = {n: prose(n) for n in range(12)} | {20: "too short", 21: None, 22: prose(3), 23: prose(4) + " more",
                                               24: prose(60) + " " + leak, 25: prose(61) + " " + secret}
    docs = spark.createDataFrame([(key, text, "en", None, text and len(text)) for key, text in texts.items()],
                                 odd_docs(spark).schema)
    docs.unionByName(docs.where("doc_id in (5, 22)")).write.parquet(f"{scratch}/documents.parquet")  # delivered twice
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.dtypes == docs.dtypes
    kept = {row.doc_id: row for row in left.collect()}
    assert left.count() == len(kept)
    assert set(kept) == {*range(12), 25}
    assert kept[25].text == prose(61) + " [secret]" and kept[25].n_chars == len(kept[25].text)
    packed = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(kept)
    for docs in (odd_docs(spark), no_docs(spark)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, scratch)
        assert docs.columns[0] == "doc_id" and docs.count() >= 0
