"""Every column that the jobs report, against plain Python."""

import base64
import hashlib
import re
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from aerotrace.llm.main_text import page_main_texts
from aerotrace.llm.packing import packed_documents, read_tokenizer
from aerotrace.llm.quality_model import document_quality_scores
from aerotrace.llm.quality_rules import document_quality_rules
from aerotrace.llm.secret_scan import document_secrets
from aerotrace.llm.shards import document_shards
from aerotrace.llm.storage import read_table
from aerotrace.llm.warc import archived_pages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}


def texts(spark, tables_dir):
    return {row.doc_id: row.text or "" for row in read_table(spark, tables_dir, "documents").collect()}


def test_shards(spark, small_dir):
    docs = texts(spark, small_dir)
    found = document_shards(spark, small_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in found} == {
        key: (len(text.encode()) + 16, zlib.crc32(text.encode())) for key, text in docs.items()}
    assert {(row.law, row.grown_shard) for row in found} == {("rows", None)}
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(40)) and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_secrets(spark, small_dir):
    found = {row.doc_id: row for row in document_secrets(spark, small_dir).collect()}
    counted = 0
    for key, text in texts(spark, small_dir).items():
        spans = [(match.start(), place, kind, match.end())
                 for place, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                 for match in pattern.finditer(text) if len(match[group]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        row = found.pop(key)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(span[2] == kind for span in spans) for kind in SECRETS]
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
        counted += len(spans)
    assert not found and counted


def test_packed_pieces(spark, small_dir):
    plain = Tokenizer.from_str(read_tokenizer())
    pieces = defaultdict(list)
    for row in packed_documents(spark, small_dir).collect():
        pieces[row.doc_id].append(row)
    docs = texts(spark, small_dir)
    assert set(pieces) == set(docs)
    for key, text in docs.items():
        ids = [*plain.encode(text, add_special_tokens=False).ids, 0]
        at = 0
        for row in sorted(pieces[key], key=lambda row: row.start):
            own = ids[at:at + row.length]
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
            at += row.length
        assert at == len(ids)


def test_archives(spark, small_dir):
    pages = {row.page_id: (row.html or "").encode() for row in read_table(spark, small_dir, "pages").collect()}
    last = {}
    for key in sorted(pages):
        last[pages[key]] = key
    expected = {key: (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
                      *(("response", None) if last[html] == key else ("revisit", last[html])))
                for key, html in pages.items()}
    assert {row.page_id: (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to)
            for row in archived_pages(spark, small_dir).collect()} == expected


def test_quality_counts(spark, small_dir):
    found = {row.doc_id: row for row in document_quality_rules(spark, small_dir).collect()}
    for key, text in texts(spark, small_dir).items():
        words = WORD.findall(text)
        places = defaultdict(list)
        for start in range(len(words) - 4):
            places[tuple(words[start:start + 5])].append(start)
        repeated = {start + i for own in places.values() if len(own) > 1 for start in own for i in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found.pop(key)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert not found


def test_quality_scores(spark, small_dir):
    found = document_quality_scores(spark, small_dir).collect()
    assert {row.doc_id for row in found} == set(texts(spark, small_dir))
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_main_text_lengths(spark, small_dir):
    found = page_main_texts(spark, small_dir).collect()
    assert len(found) == read_table(spark, small_dir, "pages").count()
    assert all(row.n_chars == len(row.text) and row.text == " ".join(row.text.split()) for row in found)
