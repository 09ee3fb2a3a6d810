"""Exact and approximate vector search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostgraph.llm import exact_search, neighbours
from hostgraph.llm.exact_search import largest_products
from hostgraph.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, row long, query string"


def table(spark, n=1500, dims=40):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (n, dims)).astype(np.float32)
    vectors[100:400] = vectors[100]
    vectors[600] = vectors[450]
    rows = [(i, v.tolist(), 0, "own") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * dims, [math.nan] * dims, [math.inf] + [0.1] * (dims - 1), [None] + [0.1] * (dims - 1)]
    rows += [(5000 + 50 * i, v, None, None) for i, v in enumerate(odd)]
    rows += [(None, [0.1] * dims, 0, "own"), rows[50]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), rows


def brute_force(rows, score, k):
    usable = [(i, np.array(v, np.float64)) for i, v, *_ in rows if i is not None and v and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all()]
    found = []
    for at, (i, v) in enumerate(usable):
        if i % 50 == 0:
            others = [(-score(v, w), j) for n, (j, w) in enumerate(usable) if n != at]
            found += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


def test_largest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "groups_for", lambda rows: 3)
    monkeypatch.setattr(exact_search, "CHUNK", 200)
    vectors, rows = table(spark)
    found = largest_products(vectors, F.col("vec_id") % 50 == 0)
    expected = brute_force(rows, lambda v, w: int(np.floor(256 * v) @ np.floor(256 * w)), 5)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == expected


def test_candidates_of_single_queries(spark, monkeypatch):
    """Clustered vectors, most of whose mass lies in the first dimensions."""
    monkeypatch.setattr(exact_search, "CHUNK", 100)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 2, (12, 64)) / np.arange(1, 65)
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.01, 64)).tolist(), 0, "own") for i in range(1200)]
    found = largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, row long, query string"), F.col("vec_id") % 50 == 0)
    expected = brute_force(rows, lambda v, w: int(np.floor(256 * v) @ np.floor(256 * w)), 5)
    assert sorted(map(tuple, found.collect())) == expected


def test_scores_beyond_long_numbers(spark):
    rows = [(0, [1e12, 0.0], 0, ""), (1, [1e12, 0.0], 0, ""), (2, [-1e12, 0.0], 0, ""), (3, [0.0, 0.0], 0, "")]
    found = largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, row long, query string"), F.col("vec_id") == 0)
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, 2**63 - 1), (3, 0), (2, -(2**63))]


def test_nearest_neighbours_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 600)
    vectors, rows = table(spark)
    found = sorted(map(tuple, nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()))
    cosine = lambda v, w: v @ w / (np.linalg.norm(v) * np.linalg.norm(w))
    expected = brute_force([r for r in rows if r[1] and any(r[1])], cosine, 5)
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    pairs = {(q, j) for q, _, j, _ in expected}
    # Equal vectors tie, and rounding may order them either way: judge by score.
    least = {(q, rank): score for q, rank, _, score in expected}
    assert np.mean([s >= least[q, rank] - 1e-9 for q, rank, _, s in found]) >= 0.95
    by_id = {i: np.array(v) for i, v, *_ in rows if i is not None and v and i < 1500}
    assert all(s == pytest.approx(cosine(by_id[q], by_id[j]), abs=1e-12) for q, _, j, s in found)
    assert len(pairs & {(q, j) for q, _, j, _ in found}) >= 0.9 * len(pairs)


def test_few_or_no_vectors(spark):
    for search in (largest_products, nearest_neighbours):
        empty = spark.createDataFrame([], SCHEMA)
        assert search(empty, F.col("vec_id") % 50 == 0).collect() == []
        few = spark.createDataFrame([(0, [1.0, 0.0], 0, ""), (1, [1.0], 0, ""), (2, [0.0, 1.0], 0, "")], SCHEMA)
        found = search(few, F.col("vec_id") % 50 == 0).collect()
        assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1), (0, 2, 2)]
