"""Exact search for the largest inner products by columnar branch and bound.

Vectors are stored dimension by dimension.  Products are summed over one block of
dimensions after the other.  What the remaining dimensions can still add is at most the
product of the lengths of both remainders, so vectors that cannot reach the best matches
found so far are left out of the later blocks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgraph.llm.vectors import best, search_all, usable_vectors

#: Dimensions summed before vectors are left out.
BLOCK = 16
#: Vectors compared together; their sums then fit into a CPU's cache.
CHUNK = 4096
#: Share of pairs still able to match from which on queries are compared one by one.
FEW = 0.1
#: Rows of a group, at most.
GROUP = 500_000


def groups_for(rows: int) -> int:
    """Groups grow with the root of the rows, which balances rows against repeated queries."""
    return max(math.isqrt(rows // 1024), -(-rows // GROUP))


def _remainders(columns: np.ndarray) -> list[np.ndarray]:
    """Length of what each vector has after every block of dimensions."""
    return [np.sqrt(np.square(columns[at:]).sum(axis=0)) for at in range(BLOCK, len(columns) + BLOCK, BLOCK)]


class VerticalVectors:
    """Vectors as whole numbers, by dimension, those with most mass first."""

    def __init__(self, vectors: np.ndarray, scale: int):
        self.scale = scale
        vectors = self._whole(vectors)
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.columns = np.ascontiguousarray(vectors.T[self.order])
        self.rest = _remainders(self.columns)

    def _whole(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self.scale * vectors.astype(np.float64))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, place, score)`` of the ``k`` largest inner products of each query."""
        wanted = np.ascontiguousarray(self._whole(queries).T[self.order])
        wanted_rest = _remainders(wanted)
        least = np.full(len(queries), -np.inf)
        found = (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        for start in range(0, self.columns.shape[1], CHUNK):
            left = np.arange(start, min(start + CHUNK, self.columns.shape[1]))
            sums, query = np.zeros((len(queries), len(left))), None
            for block, (rest, own_rest) in enumerate(zip(self.rest, wanted_rest)):
                dims = slice(block * BLOCK, (block + 1) * BLOCK)
                # Scores are whole numbers, so adding 1/2 makes up for rounded lengths.
                if query is None:
                    sums += wanted[dims].T @ self.columns[dims, left]
                    able = sums + own_rest[:, None] * rest[left] + 0.5 > least[:, None]
                    if able.mean() > FEW:
                        able = able.any(axis=0)
                        left, sums = left[able], sums[:, able]
                        continue
                    # From here on, each query goes on with its own candidates only.
                    query, at = np.nonzero(able)
                    left, sums = left[at], sums[query, at]
                else:
                    sums += np.einsum("ij,ij->j", wanted[dims, query], self.columns[dims, left])
                    able = sums + own_rest[query] * rest[left] + 0.5 > least[query]
                    query, left, sums = query[able], left[able], sums[able]
            # Later places lose ties, so only higher scores count.
            if query is None:
                query, at = np.nonzero(sums > least[:, None])
                new = (query, left[at], sums[query, at])
            else:
                higher = sums > least[query]
                new = (query[higher], left[higher], sums[higher])
            found = best(*(np.concatenate(pair) for pair in zip(found, new)), k)
            last = np.searchsorted(found[0], np.arange(len(queries)), side="right") - 1
            full = np.bincount(found[0], minlength=len(queries)) == k
            least[full] = found[2][last[full]]
        return found


def largest_products(
    table: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds:
    ``query_id, rank, vec_id, score``.

    Every component ``x`` counts as the whole number ``floor(scale * x)``.  A row is not
    compared with itself; ties go to the smaller id.  Scores are exact below 2**53; those
    beyond BIGINT become its largest or smallest number.

    Rows without an id, and vectors that are null or hold a null or non-finite component,
    take no part.  Shorter vectors are filled up with zeros.  A repeated row is a row of its
    own, other columns are ignored, and an empty table gives no rows.
    """
    vectors = usable_vectors(table, is_query, id_col, vector_col)
    found = search_all(vectors, k, groups_for, lambda rows: VerticalVectors(rows, scale))
    score = F.col("score")
    largest = F.when(score >= 2.0**63, 2**63 - 1).when(score < -(2.0**63), -(2**63))
    return found.withColumn("score", F.coalesce(largest, score.try_cast("long")))
