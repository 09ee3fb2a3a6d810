"""Token files: texts as frequency-ranked ids in a byte-aligned variable-length code.

A file holds blocks of whole documents in ascending order of their ids.  In each
block the token ids are ranked by their frequency there, so that the commonest 256
take one byte each and nearly all others two.  The data bytes of all ranks lie
together; control bytes, four 2-bit byte counts each, lie apart from them.  Ranks
are read back with one look-up of the control bytes in a table.

Files are written by Spark's Parquet writer, so they work on every file system and
a task that is run again leaves no half-written or doubled blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.llm.batches import batch_of, schema_of
from hostgraph.llm.tokens import TextEncoder

#: A block is closed by the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 19
#: Byte counts of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def compress(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(ranking, control, data)`` of token ids; ranking lists the ids, commonest first."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[ranking] = np.arange(len(ranking))
    ranks = rank[ids]
    extra = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        extra[: len(ids)] += ranks >= limit
    control = extra.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[: len(ids), None]
    return ranking.tobytes(), control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def expand(ranking: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` token ids that :func:`compress` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[np.arange(4, dtype=np.uint8) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranking, "<u4")[ranks.view("<u4").reshape(-1)]


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    special_as_text: bool = False,
) -> None:
    """Encode every text, followed by ``end_id``, and write the files to the new folder ``path``.

    Names of special tokens in texts become these tokens, unless ``special_as_text``.
    Null and empty texts hold the end id alone.  Repeated rows are written each
    time, null ids come first, other columns are ignored, and an empty table
    gives files without documents.
    """
    schema, arrow = schema_of(
        part=T.IntegerType(),
        start=T.LongType(),
        tokens=T.LongType(),
        doc_ids=T.ArrayType(docs.schema[id_col].dataType),
        doc_tokens=T.ArrayType(T.LongType()),
        ranking=T.BinaryType(),
        control=T.BinaryType(),
        data=T.BinaryType(),
    )
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder.shared(vocabulary, special_as_text), TaskContext.get().partitionId()
        start, size, held, names = 0, 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            row = (part, start, len(ids), names, [len(x) // 4 for x in held], *compress(ids))
            return batch_of(([x] for x in row), arrow)

        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                held.append(encoder.encode(text.as_py()) + end)
                names.append(name.as_py())
                size += len(held[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start, size, held, names = start + size, 0, [], []
        if held:
            yield block()

    key = F.col(id_col)
    ordered = docs.select(key, F.col(text_col)).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: ``doc_id``, ``start`` (tokens of all
    documents before it) and ``ids`` (binary, little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(path)
    # One number per file that the writer made, as in a listing of the folder.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    before = dict(zip([p.part for p in parts], np.cumsum([0, *(p.tokens for p in parts)]).tolist()))
    id_type = blocks.schema["doc_ids"].dataType.elementType
    schema, arrow = schema_of(doc_id=id_type, start=T.LongType(), ids=T.BinaryType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, n, names, lengths, *code = (c[i].as_py() for c in batch.columns)
                ids = expand(*code, n).tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                cut = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = (names, starts + (before[part] + start), cut)
                yield batch_of(columns, arrow)

    return blocks.select(
        "part", "start", "tokens", "doc_ids", "doc_tokens", "ranking", "control", "data"
    ).mapInArrow(decode, schema)
