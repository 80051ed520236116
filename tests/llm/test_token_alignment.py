"""Token alignment against a plain version that compares all pairs of tokens."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from aerotrace.llm.packing import byte_characters, read_tokenizer
from aerotrace.llm.token_alignment import align_corpus, read_pieces
from tests.llm.rows import no_docs, odd_docs, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = [None, "", " ", "  two  spaces \n\n and lines\t", "<|endoftext|> in a text, and <s>", "a▁b is not given back",
         "Ünïcödé £ 🙂 é ﬁ", "unhappiness " * 3, "x" * 400, prose(1), prose(1), prose(4, 60)]


def tokens_of(text):
    """Ids and bytes of both sides, straight from the tokenizer libraries."""
    import sentencepiece
    import tokenizers

    byte = byte_characters()
    a_side = tokenizers.Tokenizer.from_str(read_tokenizer())
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=read_pieces())
    a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
    a_bytes = [bytes(byte[c] for c in a_side.id_to_token(i)) for i in a]
    pieces = [b_side.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    whole = (" " + text).encode()
    return (a, b, a_bytes, b_bytes) if b"".join(a_bytes) == whole == b"".join(b_bytes) else ([], [], [], [])


def ranges(tokens):
    ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def plain_alignment(texts):
    found, documents = [], Counter()
    for text in texts:
        a, b, a_bytes, b_bytes = tokens_of(text) if text else ([], [], [], [])
        a_ranges, b_ranges = ranges(a_bytes), ranges(b_bytes)
        cuts = sorted({end for _, end in a_ranges} & {end for _, end in b_ranges})
        groups = ["|".join(",".join(str(i) for i, (_, end) in zip(ids, side) if low < end <= high)
                           for ids, side in ((a, a_ranges), (b, b_ranges))) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, (s, e) in zip(a, a_ranges) for j, (t, f) in zip(b, b_ranges) if s < f and t < e]
        documents.update(set(links))
        found.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (a, _), count in documents.items():
        most[a] = max(most[a], count)
    return [(n_a, n_b, len(groups), len(links), sum(documents[link] == most[link[0]] for link in links),
             sum(documents[link] for link in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, links in found]


def test_every_column_agrees_with_all_pairs_of_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    aligned, pairs = align_corpus(docs, read_tokenizer(), read_pieces())
    rows = {row["doc_id"]: tuple(row)[1:] for row in aligned.collect()}
    expected = plain_alignment(TEXTS)
    assert [rows[i] for i in range(len(TEXTS))] == expected
    assert sum(row[3] for row in expected) > 300
    assert pairs.where("best").count() >= pairs.select("a").distinct().count()


def test_odd_rows_and_columns(spark):
    docs = odd_docs(spark).withColumnsRenamed({"source": "a", "lang": "row"})
    aligned, _ = align_corpus(docs, read_tokenizer(), read_pieces())
    rows = aligned.collect()
    assert len(rows) == docs.count()
    assert all(row["n_a"] + row["n_b"] - row["n_groups"] == row["n_links"] for row in rows)
    assert {row["doc_id"] for row in rows if not row["n_a"]} == {0, 1}
    assert align_corpus(no_docs(spark), read_tokenizer(), read_pieces())[0].count() == 0
