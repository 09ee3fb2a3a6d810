"""Approximate nearest neighbours by cosine with a small-world graph for each shard.

Every vector is in the lowest layer of its shard's graph, and each higher layer keeps a
random part of the one below.  A layer is a flat array with one row of neighbours per
vector.  A search walks to the nearest vector of each layer in turn and, in the lowest,
follows the neighbours of the best vectors seen until none of these is left unvisited.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgraph.llm.vectors import best, search_all, usable_vectors

#: Rows of a shard, about.
SHARD = 8192
#: Neighbours that a vector chooses in each layer; as many others may choose it.
LINKS = 16
#: Nearest vectors among which it chooses.
CHOICE = 48
#: Best vectors that a search keeps in the lowest layer.
KEPT = 96
#: Vectors whose neighbours are visited in one step.
STEP = 6
#: Vectors linked together.
TOGETHER = 512


def link(units: np.ndarray) -> np.ndarray:
    """Neighbours of every vector, as rows of places filled up with the vector's own.

    Of its nearest vectors, one chooses those that are nearer to it than to any chosen
    before, then the nearest of the others.  Links lead both ways.
    """
    n, choice = len(units), min(CHOICE, len(units) - 1)
    chosen = []
    for at in range(0, n if choice else 0, TOGETHER):
        part = np.arange(at, min(at + TOGETHER, n))
        near = units[part] @ units.T
        near[np.arange(len(part)), part] = -np.inf
        places = np.argpartition(-near, choice - 1, axis=1)[:, :choice]
        near = np.take_along_axis(near, places, axis=1)
        order = np.argsort(-near, axis=1)
        places, near = np.take_along_axis(places, order, axis=1), np.take_along_axis(near, order, axis=1)
        between = units[places] @ units[places].transpose(0, 2, 1)
        spread = np.zeros(places.shape, bool)
        for i in range(choice):
            spread[:, i] = ~(spread[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
        order = np.argsort(~spread, axis=1, kind="stable")[:, :LINKS]
        chosen.append(np.take_along_axis(places, order, axis=1))
    table = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    if chosen:
        out = np.concatenate(chosen)
        table[:, : out.shape[1]] = out
        source, target = np.repeat(np.arange(n), out.shape[1]), out.reshape(-1)
        nearness = np.einsum("ij,ij->i", units[source], units[target])
        target, source, _ = best(target, source, nearness, LINKS)
        table[target, LINKS + np.arange(len(target)) - np.searchsorted(target, target)] = source
    return table


class Layer:
    """Unit vectors and their neighbours; ``below`` has their places in the next lower layer."""

    def __init__(self, units: np.ndarray, below: np.ndarray):
        self.units, self.below, self.links = units, below, link(units)

    def walk(self, queries: np.ndarray, start: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``kept`` best vectors seen by each query on its way
        from ``start``; unused entries have a cosine of minus infinity."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.units)), bool)
        seen[rows[:, 0], start] = True
        places = np.repeat(start[:, None], kept, axis=1)
        near = np.full(places.shape, -np.inf, np.float32)
        near[:, 0] = np.einsum("ij,ij->i", self.units[start], queries)
        unvisited = near > -np.inf
        while unvisited.any():
            next_ones = np.argsort(-np.where(unvisited, near, -np.inf), axis=1)[:, :STEP]
            visit = unvisited[rows, next_ones]
            unvisited[rows, next_ones] = False
            found = self.links[np.where(visit, places[rows, next_ones], start[:, None])]
            found = np.sort(found.reshape(len(queries), -1), axis=1)
            new = ~seen[rows, found]
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            seen[rows, found] = True
            cosines = (self.units[found] @ queries[:, :, None])[:, :, 0]
            near = np.concatenate([near, np.where(new, cosines, -np.inf)], axis=1)
            places = np.concatenate([places, found], axis=1)
            unvisited = np.concatenate([unvisited, new], axis=1)
            top = np.argpartition(-near, kept - 1, axis=1)[:, :kept]
            near, places, unvisited = near[rows, top], places[rows, top], unvisited[rows, top]
        return places, near


class SmallWorld:
    """The graph of one shard.  Equal vectors share a place in it."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        distinct, node = np.unique(vectors, axis=0, return_inverse=True)
        self.members = np.argsort(node, kind="stable")
        self.sizes = np.bincount(node)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.distinct = distinct.astype(np.float64)
        self.lengths = np.linalg.norm(self.distinct, axis=1)
        rng, places = np.random.default_rng(seed), np.arange(len(distinct))
        units = (self.distinct / self.lengths[:, None]).astype(np.float32)
        self.layers = []
        while len(places):
            self.layers.append(Layer(units, places))
            places = np.flatnonzero(rng.random(len(units)) < 1 / LINKS)
            units = units[places]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, place, cosine)`` of the ``k`` nearest found for each query."""
        queries = queries.astype(np.float64)
        lengths = np.linalg.norm(queries, axis=1)
        units = (queries / lengths[:, None]).astype(np.float32)
        at = np.zeros(len(queries), np.intp)
        for layer in self.layers[:0:-1]:
            at = layer.below[layer.walk(units, at, 1)[0][:, 0]]
        nodes, near = self.layers[0].walk(units, at, max(KEPT, k))
        query, column = np.nonzero(near > -np.inf)
        node = nodes[query, column]
        cosine = np.einsum("ij,ij->i", self.distinct[node], queries[query]) / (self.lengths[node] * lengths[query])
        copies = np.minimum(self.sizes[node], k)
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        place = self.members[np.repeat(self.starts[node], copies) + nth]
        return best(np.repeat(query, copies), place, np.repeat(cosine, copies), k)


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds:
    ``query_id, rank, vec_id, score``, where ``score`` is the cosine.

    Every row is indexed, and every query searches all shards.  A row is not compared with
    itself; ties go to the smaller id.

    Rows without an id, and vectors that are null, zero or hold a null or non-finite
    component, take no part.  Shorter vectors are filled up with zeros.  A repeated row is a
    row of its own, other columns are ignored, and an empty table gives no rows.
    """
    directed = table.where(F.exists(vector_col, lambda x: x != 0))
    vectors = usable_vectors(directed, is_query, id_col, vector_col)
    return search_all(vectors, k, lambda rows: -(-rows // SHARD), SmallWorld)
