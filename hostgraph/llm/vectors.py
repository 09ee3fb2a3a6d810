"""A set of query vectors searched against all rows of a table, group by group.

The rows are dealt evenly into groups that fit into a task's memory.  Every group gets all
queries as a stream behind its own rows, keeps the best matches of each, and the matches
of all groups are merged.  No group, query set or list of pairs passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.llm.batches import batch_of, schema_of
from hostgraph.session import written_once

#: Queries that are searched together.
TOGETHER = 256


class Index(Protocol):
    """Searches the vectors it was made from, which are in the order of their ids."""

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, place, score)`` of the ``k`` best of each query, ties to the first."""


def best(query: np.ndarray, place: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller place."""
    order = np.lexsort((place, -score, query))
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], place[order][first], score[order][first]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def usable_vectors(table: DataFrame, is_query: Column, id_col: str, vector_col: str) -> DataFrame:
    """``row, id, vector, asks`` of all rows with an id and a vector of finite numbers.

    ``row`` tells repeated rows apart.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return written_once(
        table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(vector_col, finite)).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(vector_col).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
    )


def search_all(
    vectors: DataFrame, k: int, groups_for: Callable[[int], int], index: Callable[[np.ndarray], Index]
) -> DataFrame:
    """The ``k`` best matches of each asking row of :func:`usable_vectors`:
    ``query_id, rank, vec_id, score``.

    ``groups_for`` gives the number of groups for a number of rows.  Shorter vectors are
    filled up with zeros.
    """
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    groups = max(1, groups_for(rows))
    zeros = F.array_repeat(F.lit(0).cast(vectors.schema["vector"].dataType.elementType), width - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", zeros))
    group = F.pmod("row", F.lit(groups)).cast("int")
    own = vectors.withColumn("asks", F.lit(False)).withColumn("group", group)
    asked = vectors.where("asks").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt = own.unionByName(asked).repartitionById(groups, F.col("group")).sortWithinPartitions("asks", "id", "row")
    kind = vectors.schema["id"].dataType
    schema, arrow = schema_of(query=T.LongType(), query_id=kind, vec_id=kind, score=T.DoubleType())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = [], None
        for batch in batches:
            asks = batch.column(3).to_numpy(zero_copy_only=False)
            split = int(np.searchsorted(asks, True))
            if split:
                held.append(batch.slice(0, split))
            if split == len(asks) or not held:
                continue
            if found is None:
                table = pa.Table.from_batches(held).combine_chunks()
                places, ids = table.column(0).to_numpy(), table.column(1).combine_chunks()
                found = index(_matrix(table.column(2).combine_chunks(), width))
            for at in range(split, len(asks), TOGETHER):
                part = batch.slice(at, TOGETHER)
                numbers = part.column(0).to_numpy()
                query, place, score = found.search(_matrix(part.column(2), width), k + 1)
                other = numbers[query] != places[place]
                query, place, score = best(query[other], place[other], score[other], k)
                asked_by, matches = part.column(1).take(pa.array(query)), ids.take(pa.array(place))
                yield batch_of((numbers[query], asked_by, matches, score), arrow)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        dealt.select("row", "id", "vector", "asks")
        .mapInArrow(search, schema)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
