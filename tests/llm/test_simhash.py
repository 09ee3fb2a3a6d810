"""SimHash near-duplicates against a plain version of the same rule."""

import random

import numpy as np
import xxhash

from hostgraph.llm import simhash

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(fps):
    parent = {i: i for i in fps}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in fps:
        for j in fps:
            if (fps[i] ^ fps[j]).bit_count() <= 2:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in fps}


def test_components_match_plain_version(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "Ünd", "a b"]
    texts = [None, "", " \t ", "one", "Two Words", "two\nwords", "x " * 500]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice((3, 9, 120, 400)))]
        texts += [" ".join(base), " ".join(base).upper(), " ".join([*base[:-1], "changed"])]
    rows = [(i * 3, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[9]], SCHEMA)
    found = simhash.near_duplicates(docs).collect()
    expected = {i: plain_fingerprint(t) for i, t, _ in rows}
    groups = plain_components(expected)
    assert len(found) == len(rows) + 1
    assert len(set(groups.values())) < len(groups) - 20
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{fp:016x}", groups[i]) for i, fp in expected.items()
    }


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_finds_every_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 3000)).astype(np.uint64)
    fps = np.unique(np.concatenate([base, rng.choice(base, 3000) ^ flips[0] ^ flips[1] ^ flips[2]]))
    index = simhash.GrayIndex(fps)
    query, found = index.search(fps, 2)
    assert set(zip(query.tolist(), index.fps[found].tolist())) == {
        (i, int(b)) for i, a in enumerate(fps) for b in fps[np.bitwise_count(a ^ fps) <= 2]
    }


def test_crowded_parts_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rng = random.Random(2)
    fps = {rng.getrandbits(20) << 40 | rng.choice((1, 2, 1 << 63)) for _ in range(400)}
    fps |= {fp ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for fp in sorted(fps)[:150]}
    signed = [(fp - (fp >> 63 << 64),) for fp in fps]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), 2)
    found = simhash.connected_components(links).collect()
    got, wanted = {}, {}
    for r in found:
        got.setdefault(r.component, set()).add(r.node % 2**64)
    for fp, root in plain_components({fp: fp for fp in fps}).items():
        wanted.setdefault(root, set()).add(fp)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in wanted.values() if len(g) > 1)
