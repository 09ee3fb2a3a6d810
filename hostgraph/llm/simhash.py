"""SimHash near-duplicates: documents linked by fingerprints that differ in few bits.

Links are found with a hierarchical index.  Fingerprints are sorted by their rank in
Gray-code order, in which neighbours differ in few bits, and grouped level by level.
Each node keeps the bits that all its fingerprints share and that its parent does not
have yet.  A search adds up the differences on the way down and leaves a node, with
everything below it, once they exceed the limit.

Fingerprints at most ``d`` bits apart agree on one of ``d + 1`` parts of their bits, so
each is sent to the tasks that index the fingerprints sharing one of its parts.  A part
that very many share is divided by the bits outside it, in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.llm.batches import batch_of, schema_of
from hostgraph.operators.graph import connected_components
from hostgraph.session import written_once

#: Fingerprints that one task indexes together, about.
BLOCK = 16_384
#: Nodes of the index that share a parent.
FANOUT = 16
#: Searches that go down the index together.
SEARCHES = 256


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of the ``width``-word shingles of a UTF-8 text, as a signed 64-bit number.

    Words end at ASCII white space and A-Z count as a-z.  A text of fewer words is one
    shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    hashes = b"".join([xxh64_digest(b" ".join(s), 42) for s in shingles])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def with_fingerprints(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, fp`` of every row."""
    schema, arrow = schema_of(doc_id=docs.schema[id_col].dataType, fp=T.LongType())

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text.as_py(), width) for text in batch.column(1)]
            yield batch_of((batch.column(0).to_pylist(), fps), arrow)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(compute, schema)


def gray_rank(fps: np.ndarray) -> np.ndarray:
    """Positions of unsigned 64-bit fingerprints in Gray-code order."""
    rank = fps.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index of distinct fingerprints; ``fps`` holds them in its order."""

    def __init__(self, fps: np.ndarray):
        self.fps = fps[np.argsort(gray_rank(fps))]
        every = np.uint64(2**64 - 1)
        levels = [(np.full(len(fps), every), self.fps)]
        while len(levels[0][0]) > FANOUT:
            mask, bits = levels[0]
            starts = np.arange(0, len(bits), FANOUT)
            same = np.bitwise_and.reduceat(mask, starts)
            same &= ~(np.bitwise_or.reduceat(bits, starts) ^ np.bitwise_and.reduceat(bits, starts))
            parent = np.arange(len(bits)) // FANOUT
            levels[0] = (mask & ~same[parent], bits)
            levels.insert(0, (same, bits[starts]))
        self.levels = levels

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, found)`` positions of all pairs that differ in at most ``most`` bits."""
        tops = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), tops), np.tile(np.arange(tops), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for depth, (mask, bits) in enumerate(self.levels):
            if depth:
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).reshape(-1)
                there = node < len(bits)
                query, apart, node = query[there], apart[there], node[there]
            apart = apart + np.bitwise_count((queries[query] ^ bits[node]) & mask[node])
            near = apart <= most
            query, apart, node = query[near], apart[near], node[near]
        return query, node


def clusters(fps: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``(fingerprint, smallest of its cluster)`` for distinct fingerprints, where
    clusters are chains of links of at most ``most`` bits.

    Links are merged as they are found; no list of all pairs is ever held.
    """
    index = GrayIndex(fps)
    root = np.arange(len(fps))
    for at in range(0, len(fps), SEARCHES):
        a, b = index.search(index.fps[at : at + SEARCHES], most)
        a, b = a + at, b
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != root[root]).any():
                root = root[root]
    return index.fps, index.fps[root]


def _divided(mask: int, parts: int) -> list[int]:
    """``mask`` joined with each of ``parts`` equal shares of the bits outside it."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[len(free) * i // parts : len(free) * (i + 1) // parts]) for i in range(parts)]


def _signed(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def fingerprint_links(fps: DataFrame, most: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` at most ``most`` bits apart.

    They are stars, one per cluster and task, not all pairs.
    """
    masks, groups = [0], []
    rows = fps.select("fp", F.lit(0).cast("long").alias("mask"))
    while masks:
        finer = {m: _divided(m, most + 1) for m in masks}
        choice = F.create_map(
            *(x for m, f in finer.items() for x in (F.lit(_signed(m)).cast("long"), F.array(*(F.lit(_signed(i)).cast("long") for i in f))))
        )
        rows = rows.select("fp", F.explode(choice[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("part", F.col("fp").bitwiseAND(F.col("mask")))
        counts = written_once(rows.groupBy("mask", "part").count().where("count > 1"))
        groups.append(rows.join(counts.where(F.col("count") <= BLOCK), ["mask", "part"], "left_semi"))
        large = counts.where(F.col("count") > BLOCK)
        # At most one number per division, however many fingerprints there are.
        masks = [m.mask % 2**64 for m in large.select("mask").distinct().collect()]
        rows = rows.join(large, ["mask", "part"], "left_semi")
    shared = groups[0]
    for group in groups[1:]:
        shared = shared.unionByName(group)
    shared = written_once(shared)
    schema, arrow = schema_of(a=T.LongType(), b=T.LongType())

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch.column(0).to_numpy().view(np.uint64) for batch in batches]
        if held:
            fps, root = clusters(np.unique(np.concatenate(held)), most)
            linked = fps != root
            yield batch_of((fps[linked].view(np.int64), root[linked].view(np.int64)), arrow)

    blocks = shared.count() // BLOCK + 1
    return shared.repartition(blocks, "mask", "part").select("fp").mapInArrow(link, schema)


def near_duplicates(
    docs: DataFrame,
    width: int = 3,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``most`` bits are linked; the
    component is named by the smallest id that links lead to, the document's own
    included.  ``fingerprint`` is written as 16 hexadecimal digits.

    Null, empty and wordless texts share fingerprint zero and are linked like any
    others.  Each repeated row gives a row.  A null id names a component only if
    all ids in it are null.  Other columns are ignored.
    """
    prints = written_once(with_fingerprints(docs, width, id_col, text_col))
    distinct = written_once(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, most)).select(
        F.col("node").alias("fp"), F.col("component").alias("root")
    )
    named = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(lowest, "root").select("fp", "component_id")
    return prints.join(components, "fp").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
