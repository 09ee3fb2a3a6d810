"""Arrow batches between Spark and task-side functions."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def schema_of(**types: T.DataType) -> tuple[T.StructType, pa.Schema]:
    """The schema of the named columns, for Spark and for Arrow."""
    schema = T.StructType([T.StructField(name, kind) for name, kind in types.items()])
    return schema, to_arrow_schema(schema)


def batch_of(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the given column values."""
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, schema.types, strict=True)], schema=schema
    )
