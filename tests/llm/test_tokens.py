"""Encoding, packing and token files against the tokenizers library itself."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hostgraph.llm.packing import cut, pack_documents
from hostgraph.llm.token_files import compress, expand, read_token_files, write_token_files
from hostgraph.llm.tokens import TextEncoder

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
SCHEMA = "doc_id long, text string, sequence_id string, start string"
TEXTS = [
    None, "", " ", "\n", "one", " lead", "trail ", "two  spaces", "line\nbreak here", "a \n b", "tab\there too",
    "it's they'll ' s 've", "É́ é x", "no break space here", "́ alone ́", "x\x1fy z\x85 q",
    "<|endoftext|> inside <|startoftext|>", "汉字 and 🙂 👩‍👩‍👧 emoji", "3.14 2,000 %%%, end.", "ΑΣ ΑΣ Σ", "w" * 5000, "long text " * 4000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain(name, text):
    tokenizer = Tokenizer.from_file(path(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoder_equals_library(name, special_as_text):
    encoder = TextEncoder(path(name), special_as_text)
    rng = random.Random(4)
    mixed = ["".join(rng.choice(" \n\t.,'aÉ́s3$") for _ in range(rng.randrange(30))) for _ in range(2000)]
    tokenizer = encoder.tokenizer
    for text in [*TEXTS, *mixed, *TEXTS]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)


def test_unknown_pre_tokenizers_encode_whole_texts(tmp_path):
    tokenizer = Tokenizer.from_file(path(VOCABULARIES[1]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.save(str(tmp_path / "other.json"))
    encoder = TextEncoder(str(tmp_path / "other.json"))
    assert TextEncoder(path(VOCABULARIES[0])).by_word and not encoder.by_word
    text = "of the people by the people. for the people"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once(spark):
    rows = [(i, t, "own", "own") for i, t in enumerate(TEXTS)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), path(VOCABULARIES[0]), capacity=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for i, text in enumerate(TEXTS):
        ids = [*plain(VOCABULARIES[0], text), 1]
        at = []
        for start, part, total in sorted(documents[i]):
            assert (start, total) == (len(at), len(ids)) and part
            at += part
        assert at == ids
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_little_padding_for_any_length():
    for length in range(1, 5000):
        pieces = list(cut(length, 2048))
        assert sum(pieces) == length
        assert all(2048 - 2048 // n * n <= 64 for n in pieces)


def test_token_files_round_trip(spark, scratch_dir):
    rows = [(5 * i - 20, t, "own", "own") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*reversed(rows), (None, "null id", None, None)], SCHEMA)
    write_token_files(docs.repartition(5), f"{scratch_dir}/t", path(VOCABULARIES[1]))
    found = sorted(read_token_files(spark, f"{scratch_dir}/t").collect(), key=lambda r: r.start)
    at = 0
    for r, (doc_id, text) in zip(found, [(None, "null id"), *(r[:2] for r in rows)], strict=True):
        ids = [*plain(VOCABULARIES[1], text), 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


def test_code_of_rare_ids():
    rng = np.random.default_rng(0)
    ids = np.concatenate([np.arange(70_000), rng.integers(0, 300, 9_001)]).astype("<u4")
    assert (expand(*compress(ids), len(ids)) == ids).all()


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack_documents(docs, path(VOCABULARIES[0])).collect() == []
    write_token_files(docs, f"{scratch_dir}/t", path(VOCABULARIES[1]))
    assert read_token_files(spark, f"{scratch_dir}/t").collect() == []
