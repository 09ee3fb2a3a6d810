"""Source mixing and sharding against plain versions of their rules."""

import random
import zlib
from collections import defaultdict

import pytest

from hostgraph.llm.mixing import mix_sources, take_copies
from hostgraph.llm.sharding import shard_documents, smallest_capacity

SCHEMA = "doc_id long, text string, source string, size string, shard string"


def plain_targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, total = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while total > 1e-9:
        open_ = [s for s in order if target[s] < most * sizes[s] - 1e-9]
        share = total / sum(weight[s] for s in open_)
        total = 0.0
        for s in open_:
            target[s] += share * weight[s]
            total += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = []
    for source, n in {"tiny": 3, "a": 900, "b": 250, "É": 200, "Z": 150, None: 60, "void": 2}.items():
        for _ in range(n):
            text = "" if source == "void" else " ".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(1, 60)))
            rows.append((len(rows), text, source, "own", "own"))
    rows.append((len(rows), None, "a", None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(docs)
    found = mix.collect()
    words = {r[0]: len((r[1] or "").split()) for r in rows}
    source = {r[0]: r[2] for r in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, n in words.items():
        sizes[source[i]] += n
    targets = plain_targets(sizes, (1, 2, 3), 3)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert len(found) == len(rows)
    for r in found:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[s])
        assert r.target == pytest.approx(targets[s])
        assert 0 <= r.copies <= 3
        taken[s] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)
    copies = {r.doc_id: r.copies for r in found}
    assert {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()} == copies
    repeated = take_copies(docs, mix)
    assert repeated.columns == docs.columns
    got = defaultdict(int)
    for r in repeated.collect():
        got[r.doc_id] += 1
    assert got == {i: c for i, c in copies.items() if c}


def test_longer_documents_are_likelier(spark):
    rows = [(i, "w " * (10 if i % 2 else 40), source, None, None) for source in "ab" for i in range(4000)]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)]
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 3)).collect()
    taken = defaultdict(list)
    for r in mix:
        taken[r.doc_id < 4000, r.size].append(r.copies)
    share = {k: sum(c) / len(c) for k, c in taken.items()}
    # Source a wants half of its 25 words a document: chances of 0.0147 a word.
    assert share[True, 40] == pytest.approx(0.5882, abs=0.04) and share[True, 10] == pytest.approx(0.147, abs=0.04)
    assert share[False, 40] == pytest.approx(1.5882, abs=0.04) and share[False, 10] == pytest.approx(1.147, abs=0.04)


def test_documents_too_long_to_be_drawn_are_certain(spark):
    rows = [(i, "w " * (10 if i % 1001 else 1000), "a" if i < 1001 else "b", None, None) for i in range(2002)]
    mix = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 3)).collect()}
    assert (mix[0].copies, mix[1001].copies) == (1, 2)
    for source in (range(1001), range(1001, 2002)):
        taken = sum(mix[i].copies * mix[i].size for i in source)
        assert taken == pytest.approx(mix[source[0]].target, abs=10)


def plain_capacity(sizes, shards):
    def needed(capacity):
        n, fill = 1, 0
        for x in sizes:
            n, fill = (n, fill + x) if not fill or fill + x <= capacity else (n + 1, x)
        return n

    return next(c for c in range(sum(sizes) + 1) if needed(c) <= shards)


def test_smallest_capacity(spark):
    rng = random.Random(3)
    cases = [[rng.randrange(1, 40) for _ in range(rng.randrange(1, 30))] for _ in range(25)] + [[90, 1, 1, 1]]
    rows = spark.createDataFrame([(c,) for c in cases], "sizes array<long>")
    found = rows.select("sizes", smallest_capacity(rows.sizes, 4).alias("c")).collect()
    assert all(r.c == plain_capacity(r.sizes, 4) for r in found)


def test_shards_are_even_and_numbered(spark):
    rng = random.Random(2)
    texts = ["é" * rng.randrange(300) for _ in range(2000)] + ["copy"] * 300 + [None, ""]
    rows = [(i, t, "own", "own", "own") for i, t in enumerate(texts)]
    found = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(6), shards=5).collect()
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[data].add(r.shard)
    assert len(found) == len(rows) and set(slots) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_sources(docs).collect() == []
    assert shard_documents(docs).collect() == []
