"""The queries on whole tables: column types, and digests worked out by other means.

All texts are made up for the test.
"""

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from hostgraph.llm import queries

TEXTS = [
    "the first of all the texts",
    "an <|endoftext|> and a <|startoftext|> inside",
    "write to ann@example.org or call +1 555 010 7788, from 10.0.0.1 with 4111 1111 1111 1111",
    None, "", "é́ and 汉字", "the first of all the texts", "word " * 3000,
]
COLUMNS = {
    "packed_sequences": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    "token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "near_duplicate_components": "doc_id bigint, fingerprint string, component_id bigint",
    "mixed_sources": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "even_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "judged_urls": "page_id bigint, host string, path string, rule string, verdict string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "exact_matches": "query_id bigint, rank int, vec_id bigint, score bigint",
    "close_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "personal_data": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "aligned_vocabularies": "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 2 else "fr", "web" if i % 3 else None) for i, t in enumerate(TEXTS)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write(rows, "doc_id long, text string, lang string, source string", "documents")
    write([(i, [float(i), 1.0]) for i in range(60)], "vec_id long, embedding array<float>", "embeddings")
    write([(0, "http://a.net/x"), (1, None)], "page_id long, url string", "pages")
    return folder


@pytest.fixture(scope="module")
def results(spark, tables):
    found = {}
    for name, columns in COLUMNS.items():
        rows = getattr(queries, name)(spark, tables)
        assert ", ".join(" ".join(c) for c in rows.dtypes) == columns, name
        found[name] = rows.collect()
    return found


def tokens(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_ids(results):
    start = 0
    for r in sorted(results["token_files"]):
        ids = tokens("byte_bpe_50k.json", TEXTS[r.doc_id], 2)
        assert tuple(r)[1:] == (start, len(ids), crc(ids))
        start += len(ids)
    for r in results["packed_sequences"]:
        ids = tokens("word_bpe_49k.json", TEXTS[r.doc_id], 1)
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), crc(ids[r.start : r.start + r.length]))
    assert sum(r.length for r in results["packed_sequences"]) == sum(
        len(tokens("word_bpe_49k.json", t, 1)) for t in TEXTS
    )


def test_personal_data(results):
    rows = {r.doc_id: r for r in results["personal_data"]}
    assert len(rows) == len(TEXTS)
    assert tuple(rows[2])[1:5] == (1, 1, 1, 1)
    text = TEXTS[2]
    values = {"email": "ann@example.org", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 555 010 7788"}
    spans = ",".join(f"{kind}:{(at := text.index(v))}:{at + len(v)}" for kind, v in values.items())
    assert (rows[2].base_sha256, rows[2].spans) == (hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_documents_are_complete(results):
    per_document = ("near_duplicate_components", "mixed_sources", "even_shards", "document_languages", "aligned_vocabularies")
    for name in per_document:
        assert sorted(r.doc_id for r in results[name]) == list(range(len(TEXTS))), name
    for r in results["even_shards"]:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "bytes")
    for r in results["document_languages"]:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not TEXTS[r.doc_id])
    groups = {r.doc_id: r.component_id for r in results["near_duplicate_components"]}
    assert groups[0] == groups[6] == 0 and groups[3] == groups[4]
    mixed = results["mixed_sources"]
    assert sum(r.taken for r in mixed) == pytest.approx(sum(r.size for r in mixed), abs=3000)


def test_searches_and_urls(results):
    assert {(r.query_id, r.rank) for r in results["exact_matches"]} == {(q, k) for q in (0, 50) for k in range(1, 6)}
    assert [r.vec_id for r in sorted(results["exact_matches"]) if r.query_id == 50] == [59, 58, 57, 56, 55]
    assert {(r.query_id, r.rank) for r in results["close_embeddings"]} == {(q, k) for q in (0, 50) for k in range(1, 6)}
    listed, other = sorted(map(tuple, results["judged_urls"]))
    assert listed == (0, "a.net", "/x", "net/", "block")
    assert other[:4] == (1, "", "", None) and other[4] in ("allow", "block")
