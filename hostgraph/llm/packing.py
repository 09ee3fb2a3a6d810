"""Harmonic packing: fill training sequences of fixed capacity with token pieces.

Piece lengths fall into reciprocal-capacity classes: class ``k`` holds pieces
longer than ``capacity / (k + 1)`` and at most ``capacity / k``, and each of its
sequences takes exactly ``k`` of them.  A sequence is complete without looking at
any other, so every worker packs its own documents and nothing is shuffled.

Documents may be cut.  Whole sequences are cut off first; from the rest, pieces
of exactly ``capacity / k`` are cut off until what remains fills its class well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.llm.batches import batch_of, schema_of
from hostgraph.llm.tokens import TextEncoder

#: Share of a sequence that may stay empty before a piece is cut to fit its class.
SLACK = 0.01
#: Pieces of at most capacity / SMALLEST are never cut.
SMALLEST = 32
#: Pieces given to Spark at a time.
ROWS_OUT = 1000


def cut(length: int, capacity: int) -> Iterator[int]:
    """Lengths of the pieces, in order, that a document of ``length`` tokens is cut into."""
    while length >= capacity:
        yield capacity
        length -= capacity
    while length:
        k = capacity // length
        if k >= SMALLEST or capacity - k * length <= SLACK * capacity:
            yield length
            return
        yield capacity // (k + 1)
        length -= capacity // (k + 1)


def fill(pieces: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences, as lists of pieces, from pieces whose last element is their token ids.

    The few pieces left in unfinished sequences at the end share common ones,
    longest first, each in the first that has room.
    """
    open_bins = defaultdict(list)
    for piece in pieces:
        k = capacity // (len(piece[-1]) // 4)
        open_bins[k].append(piece)
        if len(open_bins[k]) == k:
            yield open_bins.pop(k)
    rest: list[list] = []
    for piece in sorted((p for b in open_bins.values() for p in b), key=lambda p: -len(p[-1])):
        n = len(piece[-1]) // 4
        room = next((b for b in rest if b[0] >= n), None)
        if room is None:
            rest.append(room := [capacity])
        room[0] -= n
        room.append(piece)
    yield from (b[1:] for b in rest)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_as_text: bool = False,
) -> DataFrame:
    """Pack the tokens of every text, each followed by ``end_id``, into sequences.

    Returns one row per piece: the document's id, ``start`` (its tokens before the
    piece), ``ids`` (binary, little-endian unsigned 32-bit token ids),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (the piece's
    place there, without gaps).  Each token of each row lies in one piece.

    Names of special tokens in texts become these tokens, unless ``special_as_text``.
    Null and empty texts hold the end id alone.  Repeated rows are packed each time,
    null ids stay null, other columns are ignored, and an empty table gives no rows.
    """
    schema, arrow = schema_of(
        doc_id=docs.schema[id_col].dataType,
        start=T.LongType(),
        doc_tokens=T.LongType(),
        sequence_id=T.LongType(),
        offset=T.LongType(),
        ids=T.BinaryType(),
    )
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = TextEncoder.shared(vocabulary, special_as_text)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                at = 0
                for n in cut(len(ids) // 4, capacity):
                    yield doc_id.as_py(), at, len(ids) // 4, ids[4 * at : 4 * (at + n)]
                    at += n

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, rows = TaskContext.get().partitionId() << 40, []
        for packed in fill(pieces(batches), capacity):
            offset = 0
            for doc_id, start, total, ids in packed:
                rows.append((doc_id, start, total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1
            if len(rows) >= ROWS_OUT:
                yield batch_of(zip(*rows), arrow)
                rows = []
        if rows:
            yield batch_of(zip(*rows), arrow)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
