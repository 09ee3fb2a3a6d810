"""Aligned vocabularies against a plain comparison of whole encoded texts."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hostgraph.llm import token_alignment
from hostgraph.llm.token_alignment import BOUNDARY, NOTHING, Tokens, align_vocabularies, combine, fragment, ranges

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, groups string, row long, id string, end string"
TEXTS = [
    None, "", " ", "  ", "\n", "one", " lead", "trail ", "two  spaces", "line\nbreak here", "a \n b", "tab\there too",
    "it's they'll ' s 've", "É́ é x", "no break space", "x\x1fy z\x85 q", "a ▁ b", "▁", "nul \x00 inside",
    "<|endoftext|> inside </s> and <s>", "汉字 and 🙂 👩‍👩‍👧 emoji", "3.14 2,000 %%%, end.", "one", "one",
]


def byte_values():
    """Bytes that the characters of a byte-level vocabulary stand for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain(texts):
    """Expected rows, from whole texts and loops over bytes."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    value = byte_values()
    found = []
    for text in texts:
        wanted = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        bytes_a = [bytes(value[c] for c in a_model.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
            else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        if not text or b"".join(bytes_a) != wanted or b"".join(bytes_b) != wanted:
            found.append(([], [], ""))
            continue
        owner_a = [i for i, x in enumerate(bytes_a) for _ in x]
        owner_b = [i for i, x in enumerate(bytes_b) for _ in x]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups, group = [], ([], [])
        for at in range(len(wanted)):
            last = at + 1 == len(wanted)
            end_a, end_b = last or owner_a[at] != owner_a[at + 1], last or owner_b[at] != owner_b[at + 1]
            if end_a:
                group[0].append(a[owner_a[at]])
            if end_b:
                group[1].append(b[owner_b[at]])
            if end_a and end_b:
                groups.append("|".join(",".join(map(str, g)) for g in group))
                group = ([], [])
        found.append((links, [len(a), len(b), len(groups)], ";".join(groups)))
    counts = Counter(link for links, _, _ in found for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (*(sizes or [0, 0, 0]), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), text)
        for links, sizes, text in found
    ]


def random_texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("  \n\t.,'aetionÉ́s3$汉") for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("digest", [False, True])
def test_equals_plain_comparison(spark, monkeypatch, digest):
    # Short ranges, so that texts are cut in many places, and more of them than are combined at once.
    monkeypatch.setattr(token_alignment, "RANGE", 7)
    texts = [*TEXTS, *random_texts(1, 300), "thequickbrownfox" * 9 + " jumps over " * 20, "of the " * 200]
    docs = spark.createDataFrame([(i, t, "own", i, "own", "own") for i, t in enumerate(texts)], SCHEMA)
    rows = align_vocabularies(docs.repartition(3), *FILES, digest=digest).collect()
    expected = plain(texts)
    assert len(rows) == len(texts)
    for r in rows:
        *numbers, groups = expected[r.doc_id]
        if digest and groups:
            groups = hashlib.sha256(groups.encode()).hexdigest()
        assert tuple(r)[1:] == (*numbers, groups), repr(texts[r.doc_id])


def test_ranges_take_every_byte_once():
    for text in [*filter(None, TEXTS), *filter(None, random_texts(2, 500)), "x" * 50 + " y " + "z" * 50]:
        whole, end = (" " + text).encode(), 0
        for words, start, low, high in ranges(text, 8):
            assert low == end and whole[start:].startswith(words.encode())
            assert start <= low < high <= start + len(words.encode())
            end = high
        assert end == len(whole)


def test_fragments_are_a_monoid():
    rng = np.random.default_rng(3)
    shape = lambda f: (*(x.tolist() for x in (*f.head, *f.tail)), None if f.closed is None else [
        np.concatenate([np.zeros((0, 2), np.int64), *(c[side] for c in f.closed)]).tolist() for side in (0, 1)
    ])
    for _ in range(300):
        ends = [np.append(np.flatnonzero(rng.random(40) < 0.3) + 1, 41) for _ in (0, 1)]
        tokens = Tokens(*(np.stack([rng.integers(0, 9, len(e)), e], 1) for e in ends))
        parts, rest = [], tokens
        for byte in np.sort(rng.integers(0, 42, 6)):
            part, rest = rest.split(byte)
            parts.append(fragment(part))
        parts.append(fragment(rest))
        assert shape(reduce(combine, parts)) == shape(fragment(tokens))
        while len(parts) > 1:  # in any order
            i = rng.integers(0, len(parts) - 1)
            parts[i : i + 2] = [combine(parts[i], parts[i + 1])]
        assert shape(parts[0]) == shape(fragment(tokens))
        assert shape(combine(NOTHING, parts[0])) == shape(combine(parts[0], NOTHING)) == shape(parts[0])
        assert combine(combine(BOUNDARY, parts[0]), BOUNDARY).head == BOUNDARY.head


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "two words"), (None, "two words"), (2**60 + 1, "x " * 40_000)], "doc_id long, text string")
    rows = align_vocabularies(docs, *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in rows)[:2] == [(0, 2), (0, 2)]
    assert max(r.doc_id or 0 for r in rows) == 2**60 + 1
    assert align_vocabularies(docs.limit(0), *FILES).collect() == []
