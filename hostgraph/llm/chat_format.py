"""Conversations formatted as training texts, assembled column by column.

Each turn becomes ``start role middle text end``.  Control strings inside roles and texts
are escaped, so a text cannot pose as a turn, and the formatted text can be read back.
Segment lengths and their running sums tell where every byte of a whole batch goes; marks
and contents are then scattered into one preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hostgraph.llm.batches import schema_of
from hostgraph.llm.turns import in_order

#: Turns are formatted together up to about this many bytes; a longer conversation
#: continues in another row.
PIECE_BYTES = 1 << 24
#: Longer contents are copied one by one, which needs no index for each byte.
COPIED_BYTES = 1 << 14
ESCAPE = "\\"


class Template(NamedTuple):
    """Marks around the parts of a turn, and the roles whose texts are learnt.

    ``controls`` are other strings that a tokenizer or a later step may take for marks.
    The first character of any mark or control string must occur in none of them again,
    so that they cannot overlap.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def pattern(self) -> str:
        """Matches control strings, with any number of escapes after their first character."""
        strings = {self.start, self.middle, self.end, *self.controls}
        first = "".join(sorted({s[0] for s in strings}))
        if any(c in s[1:] for s in strings for c in first + ESCAPE):
            raise ValueError("control strings may overlap")
        rest = "|".join(sorted(re.escape(s[1:]) for s in strings))
        return f"([{re.escape(first)}])({re.escape(ESCAPE)}*)({rest})"

    def escape(self, texts: pa.Array) -> pa.Array:
        """Texts with one more escape in each control string."""
        return pc.replace_substring_regex(texts, self.pattern(), r"\1\\\2\3")

    def unescape(self, text: str) -> str:
        """What :meth:`escape` made ``text`` from."""
        return re.sub(self.pattern(), lambda m: m[1] + m[2][1:] + m[3], text)

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of all turns in a formatted text."""
        marks = map(re.escape, (self.start, self.middle, self.end))
        found = re.findall("{}(.*?){}(.*?){}".format(*marks), formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in found]


def assemble(columns: list[pa.Array | str]) -> tuple[pa.Buffer, np.ndarray]:
    """All rows one after another, each the texts of ``columns`` joined; a plain string
    stands in every row.  Returns the bytes and where each row ends."""
    rows = max(len(c) for c in columns if not isinstance(c, str))
    lengths = np.zeros((rows, len(columns)), np.int64)
    sources = []
    for i, column in enumerate(columns):
        if isinstance(column, str):
            source = np.frombuffer(column.encode(), np.uint8)
            lengths[:, i] = len(source)
            sources.append((source, None))
        else:
            column = column.cast(pa.large_binary())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + rows + 1]
            lengths[:, i] = np.diff(offsets)
            sources.append((np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets[:-1]))
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]) if rows else 0)
    out = np.frombuffer(buffer, np.uint8)
    for i, (source, offsets) in enumerate(sources):
        start, length = starts[:, i], lengths[:, i]
        if offsets is None:
            out[start[:, None] + np.arange(len(source))] = source
            continue
        for row in np.flatnonzero(length > COPIED_BYTES):
            out[start[row] : start[row] + length[row]] = source[offsets[row] : offsets[row] + length[row]]
        short = length <= COPIED_BYTES
        start, length, offsets = start[short], length[short], offsets[short]
        places = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        out[np.repeat(start, length) + places] = source[np.repeat(offsets, length) + places]
    return buffer, ends[:, -1]


def format_turns(turns: pa.RecordBatch, template: Template) -> pa.RecordBatch:
    """One row for each conversation of a batch (``conv_id, role, text``, in order):
    ``conv_id, n_turns, formatted, learnt``."""
    ids = turns.column(0)
    role, text = (template.escape(turns.column(i)) for i in (1, 2))
    buffer, ends = assemble([template.start, role, template.middle, text, template.end])
    # Null ids are equal to each other here.
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    nulls = ids.is_null().to_numpy(zero_copy_only=False)
    last = np.append(np.flatnonzero(~(same | nulls[1:] & nulls[:-1])), len(ids) - 1)
    first = np.append(0, last[:-1] + 1)
    offsets = np.append(0, ends[last]).astype(np.int32)
    formatted = pa.Array.from_buffers(pa.string(), len(last), [None, pa.py_buffer(offsets), buffer])
    # The same sums over characters tell where texts lie in the formatted ones.
    chars = [np.full(len(ids), len(template.start)), pc.utf8_length(role).to_numpy(), np.full(len(ids), len(template.middle)),
             pc.utf8_length(text).to_numpy(), np.full(len(ids), len(template.end))]
    at = np.cumsum(np.stack(chars, 1)).reshape(-1, len(chars))
    begins = np.repeat(at[first, 0] - chars[0][first], last - first + 1)
    learnt = np.flatnonzero(pc.is_in(turns.column(1), pa.array(template.learnt, pa.string())).to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays([at[learnt, 2] - begins[learnt], at[learnt, 3] - begins[learnt]], ["start", "end"])
    per_row = np.append(np.searchsorted(learnt, first), len(learnt)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(last)), pa.array(last - first + 1), formatted, pa.ListArray.from_arrays(per_row, spans)],
        ["conv_id", "n_turns", "formatted", "learnt"],
    )


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all conversations (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``part``, which orders the rows of one conversation; ``n_turns``;
    ``formatted``; ``learnt``, the spans of ``formatted`` (``start, end`` in characters)
    that training should learn; and ``complete``.  A conversation is one row, unless it is
    longer than :data:`PIECE_BYTES` or two tasks share it; where that cannot be ruled out,
    ``complete`` is false.  Rows are cut between turns.

    Turns without a number come first, and turns with equal ones are ordered by role and
    text, repeated rows included.  Null roles and texts are empty, rows without a
    ``conv_id`` form one conversation, other columns are ignored, and an empty table
    gives no rows.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema, arrow = schema_of(
        conv_id=conversations.schema["conv_id"].dataType, part=T.LongType(), n_turns=T.LongType(),
        formatted=T.StringType(), learnt=T.ArrayType(span), complete=T.BooleanType(),
    )

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        unsure = True  # the task's first conversation may have begun in another one
        for turns, closed in _whole_conversations(batches):
            rows = format_turns(turns, template)
            complete = np.ones(rows.num_rows, bool)
            complete[0], complete[-1] = not unsure, closed and not (unsure and rows.num_rows == 1)
            columns = [rows.column(0), pa.array(part + np.arange(rows.num_rows)), *rows.columns[1:], pa.array(complete)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)
            part, unsure = part + rows.num_rows, not closed

    return in_order(conversations).select("conv_id", "role", "text").mapInArrow(formatted, schema)


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Batches anew, cut between conversations where these are not too long; and whether
    the last conversation of each is known to end there."""
    held = None
    for batch in batches:
        for start, stop in _slices(batch):
            rows = batch.slice(start, stop - start)
            held = rows if held is None else pa.concat_batches([held, rows])
            last = held.column(0)[-1]
            begin = held.num_rows
            while begin and held.column(0)[begin - 1] == last:
                begin -= 1
            if begin:
                yield held.slice(0, begin), True
                held = held.slice(begin)
            if held.nbytes > PIECE_BYTES:
                yield held, False
                held = None
    if held is not None:
        yield held, False


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Bounds of runs of rows of about :data:`PIECE_BYTES` each."""
    sizes = sum(pc.binary_length(batch.column(i)).to_numpy() for i in (1, 2))
    piece = np.cumsum(sizes) // PIECE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    return ((a, b) for a, b in zip(bounds, bounds[1:]) if a < b)
