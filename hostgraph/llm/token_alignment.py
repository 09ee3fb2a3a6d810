"""Which tokens of two vocabularies cover the same bytes of a text.

Both vocabularies encode every text.  Wherever a token of each ends at the same byte, a
group closes; two tokens are linked if their bytes overlap.  Links are counted over the
whole corpus, which shows how tokens of one vocabulary translate into the other.

Neither vocabulary joins characters across a single space between two words, so words
are encoded apart and remembered.  Long texts are shared among tasks by byte range.  A
range takes the tokens that end in it, so its first and last groups may be open.  Such
:class:`Fragment` values form a monoid: :func:`combine` closes what is open between two
neighbours, in whatever order neighbours are combined.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.llm.batches import batch_of, schema_of
from hostgraph.session import written_once

#: A space where each vocabulary starts a new token.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Longer texts are shared among tasks in ranges of about this many characters.
RANGE = 1 << 16
#: Documents are handed on in blocks of at least this many words, but for a task's last.
BLOCK_WORDS = 1 << 18
#: Distinct words remembered by each Python worker, some 150 MB; then it starts anew.
REMEMBERED_WORDS = 400_000
#: Words encoded, and ranges of long texts aligned, by one call.
WORDS_AT_ONCE, RANGES_AT_ONCE = 10_000, 64
#: Neighbouring fragments combined by one call.
FAN = 16


class Tokens(NamedTuple):
    """Neighbouring tokens of both vocabularies: rows of ``(id, byte at which it ends)``."""

    a: np.ndarray
    b: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]))

    def split(self, byte: int) -> tuple[Tokens, Tokens]:
        """The tokens that end at ``byte`` or before, and the others."""
        i, j = (np.searchsorted(x[:, 1], byte, "right") for x in self)
        return Tokens(self.a[:i], self.b[:j]), Tokens(self.a[i:], self.b[j:])

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a[:, 1], self.b[:, 1], assume_unique=True)


NO_TOKENS = Tokens(np.zeros((0, 2), np.int64), np.zeros((0, 2), np.int64))


class Fragment(NamedTuple):
    """What is known of a byte range: ``head``, tokens up to the first common end;
    ``closed``, runs of whole groups; ``tail``, tokens after the last common end.

    Without any common end, ``closed`` is None and all tokens are in ``head``.
    """

    head: Tokens
    closed: list[Tokens] | None
    tail: Tokens


#: Nothing at all, and a place where a token of each vocabulary is known to end.
NOTHING = Fragment(NO_TOKENS, None, NO_TOKENS)
BOUNDARY = Fragment(NO_TOKENS, [], NO_TOKENS)


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of tokens of which nothing else is known."""
    ends = tokens.common_ends()
    if not len(ends):
        return Fragment(tokens, None, NO_TOKENS)
    head, rest = tokens.split(ends[0])
    closed, tail = rest.split(ends[-1])
    return Fragment(head, [closed] if len(closed.a) else [], tail)


def combine(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges."""
    if x.closed is None:
        f = fragment(x.head + y.head)
        if y.closed is None:
            return f
        if f.closed is None:  # both heads are empty
            return Fragment(f.head, y.closed, y.tail)
        return Fragment(f.head, f.closed + y.closed, y.tail)
    between = x.tail + y.head
    if y.closed is None:
        ends = between.common_ends()
        done, tail = between.split(ends[-1] if len(ends) else -1)
        return Fragment(x.head, x.closed + [done] * bool(len(done.a)), tail)
    return Fragment(x.head, x.closed + [between] * bool(len(between.a)) + y.closed, y.tail)


class Vocabularies:
    """Encodes with a byte-level vocabulary of ``tokenizers`` (A) and one of
    ``sentencepiece`` with byte fallback (B); strings of special tokens are plain text."""

    def __init__(self, file_a: str, file_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Spark already gives every core a task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b)
        self.a.encode_special_tokens = True
        entries = self.a.get_vocab(with_added_tokens=True)
        # Every character of a byte-level entry stands for one byte.
        self.bytes_a = np.zeros(max(entries.values()) + 1, np.int64)
        self.bytes_a[list(entries.values())] = [len(entry) for entry in entries]
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        self.bytes_b = np.array([1 if self.b.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        # How ids stand in written groups: before another id of the same side, and as the last one.
        self.written = [
            np.array([b"%d%c" % (i, end) for i in range(n)], object)
            for n, ends in ((len(self.bytes_a), b",|"), (len(pieces), b",;"))
            for end in ends
        ]

    def comparable(self, text: str) -> bool:
        """Whether B keeps every byte of ``text`` after an added space, as A always does."""
        return "▁" not in text and self.b.normalize(text).replace("▁", " ") == " " + text

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each word after an added space."""
        a = self.a.encode_batch([" " + w for w in words], add_special_tokens=False)
        return [e.ids for e in a], self.b.encode(words, num_threads=1)

    def tokens(self, word: str, start: int) -> Tokens:
        """Tokens of one word whose added space is the text's byte ``start``."""
        (a,), (b,) = self.encode([word])
        return Tokens(
            np.stack([a, start + np.cumsum(self.bytes_a[a])], 1), np.stack([b, start + np.cumsum(self.bytes_b[b])], 1)
        )


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


class Numbers(dict):
    """Numbers keys as they come and lists the ``new`` ones."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key) -> int:
        self.new.append(key)
        number = self[key] = len(self)
        return number


class Runs:
    """Runs of whole groups, numbered: the words met so far, or parts of long texts.

    ``pairs`` numbers linked pairs, given as ``id of A * size of B + id of B``.  ``links``
    holds those of all runs; those of run ``i`` lie from ``starts[i]`` to ``starts[i + 1]``.
    ``counts[i]`` holds its tokens of A and of B, and ``groups[i]`` its groups as written.
    """

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.clear()

    def clear(self) -> None:
        self.number, self.pairs = Numbers(), Numbers()
        self.links, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.counts, self.groups = np.zeros((0, 2), np.int64), []

    def of(self, words: list[str]) -> np.ndarray:
        """Numbers of ``words``; :meth:`learn` must follow before these are used."""
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def learn(self) -> None:
        """Encode and align the words met since the last call."""
        new, self.number.new = self.number.new, []
        parts = []
        for words in batched(new, WORDS_AT_ONCE):
            sides = self.vocabularies.encode(list(words))
            flat = [np.fromiter(chain.from_iterable(side), np.int64) for side in sides]
            parts.append((*flat, np.array([list(map(len, side)) for side in sides]).T))
        if parts:
            self.add(*map(np.concatenate, zip(*parts)))

    def add(self, a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> None:
        """Append runs, given the ids of all of them and how many of each belong to one."""
        v = self.vocabularies
        ends_a, ends_b = np.cumsum(v.bytes_a[a]), np.cumsum(v.bytes_b[b])
        at_a, at_b = np.zeros((2, ends_a[-1] + 1), bool)
        at_a[ends_a] = at_b[ends_b] = True
        # How many of these ends lie before each byte.
        before = lambda ends: np.cumsum(ends) - ends
        ends, common = np.flatnonzero(at_a | at_b), at_a & at_b
        links = a[before(at_a)[ends]] * len(v.bytes_b) + b[before(at_b)[ends]]
        pairs, links = np.unique(links, return_inverse=True)
        links = np.array([self.pairs[pair] for pair in pairs.tolist()], np.int32)[links]
        run_ends = ends_a[np.cumsum(counts[:, 0]) - 1]
        self.starts = np.concatenate([self.starts, len(self.links) + np.searchsorted(ends, run_ends, "right")])
        self.links = np.concatenate([self.links, links])
        self.counts = np.concatenate([self.counts, counts])
        group = before(common)
        comma_a, last_a, comma_b, last_b = v.written
        parts = np.concatenate([
            np.where(common[ends_a], last_a[a], comma_a[a]),
            np.where(common[ends_b], last_b[b], comma_b[b]),
        ])
        parts = parts[np.argsort(np.concatenate([2 * group[ends_a], 2 * group[ends_b] + 1]), kind="stable")].tolist()
        at = _starts(counts.sum(1)).tolist()
        self.groups += [b"".join(parts[i:j]) for i, j in zip(at, at[1:])]


class Block:
    """Documents, or parts of them, and the runs that make them up."""

    def __init__(self, runs: Runs):
        self.runs, self.size = runs, 0
        self.docs, self.members = [], []

    def add(self, doc: tuple, members: np.ndarray) -> None:
        """``doc``: id, row, last byte."""
        self.docs.append(doc)
        self.members.append(members)
        self.size += len(members)

    def columns(self, digest: bool) -> tuple:
        """One row: the distinct pairs and how often each is linked; per document its place,
        numbers of tokens and links, and groups; and all links, as places among the pairs."""
        runs = self.runs
        members = np.concatenate([np.zeros(0, np.int64), *self.members])
        at = _starts(np.array([len(m) for m in self.members]))
        of_run = np.diff(runs.starts)[members]
        per_doc = [np.diff(_starts(n)[at]) for n in (*runs.counts[members].T, of_run)]
        links = runs.links[np.repeat(runs.starts[members] - _starts(of_run)[:-1], of_run) + np.arange(of_run.sum())]
        counts = np.bincount(links, minlength=len(runs.pairs))
        used = np.flatnonzero(counts)
        pairs = np.fromiter(runs.pairs, np.int64, len(runs.pairs))[used]
        order = np.argsort(pairs)
        place = np.zeros(len(runs.pairs), _width(len(used)))
        place[used[order]] = np.arange(len(used))
        groups = [b"".join(map(runs.groups.__getitem__, m.tolist())) for m in self.members]
        ids, rows, ends = zip(*self.docs)
        if rows[0] is not None:  # parts of texts, joined later
            groups = list(map(zstandard.compress, groups))
        elif digest:
            groups = [g and hashlib.sha256(g[:-1]).hexdigest().encode() for g in groups]
        else:
            groups = [g[:-1] for g in groups]
        return (
            pairs[order], counts[used[order]], ids, rows, ends, *per_doc, groups, zstandard.compress(place[links].tobytes())
        )


def _width(pairs: int) -> str:
    """The type in which places among so many pairs are written."""
    return "<u2" if pairs <= 1 << 16 else "<u4"


def _shared(file_a: str, file_b: str) -> Runs:
    """The words met by this worker process, kept from task to task."""
    store = sys.modules.setdefault("_aligned_words", ModuleType("_aligned_words")).__dict__
    if (file_a, file_b) not in store:
        store[file_a, file_b] = Runs(Vocabularies(file_a, file_b))
    return store[file_a, file_b]


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Byte ranges of a long text after an added space: whole words that cover the range,
    the byte at which these start, and the bytes after which and up to which tokens are taken."""
    text = " " + text
    start = start_byte = low = low_byte = 0
    while low < len(text):
        high = min(low + size, len(text))
        after = BETWEEN_WORDS.search(text, high)
        stop = after.start() if after else len(text)
        if stop - high > size:  # a word longer than a range is not cut
            high = stop
        high_byte = low_byte + len(text[low:high].encode())
        yield text[start:stop], start_byte, low_byte, high_byte
        # The next range starts with the word in which this one ends.
        word = high
        while word > start and not BETWEEN_WORDS.match(text, word):
            word = text.rfind(" ", start, word)
            if word < 0:
                word = start
        start_byte += len(text[start:word].encode())
        start, low, low_byte = word, high, high_byte


def align_vocabularies(
    docs: DataFrame,
    file_a: str,
    file_b: str,
    digest: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align the tokens of two vocabularies in every text.

    Returns per row: the document's id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, its links that are, corpus-wide, the commonest of their token of B (ties
    included); ``count_sum``, the corpus-wide counts of its links added up; and
    ``groups``, written like ``a1,a2|b1;a3|b2,b3``, or with ``digest`` its SHA-256.

    Texts that are null, empty or changed by B's normalization have no tokens: zeros and
    empty ``groups``.  Repeated rows count each time, null ids stay null, other columns
    are ignored, and an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.length("text") > RANGE, F.lit(False))
    block, part = schema_of(**_block_fields(id_type)), schema_of(**_block_fields(id_type), **_part_fields(id_type))
    whole = docs.where(~long).mapInArrow(_align_whole(file_a, file_b, digest, block[1]), block[0])
    whole = written_once(whole.withColumn("block", F.monotonically_increasing_id()))
    parts = _cut_long_texts(docs.where(long), id_type, file_a, file_b)
    parts = written_once(parts.mapInArrow(_align_parts(file_a, file_b, part[1]), part[0]))
    seams = _combined(parts).mapInArrow(_align_seams(file_a, file_b, block[1]), block[0])
    parts = parts.select(*seams.columns).unionByName(seams).withColumn("block", -1 - F.monotonically_increasing_id())
    parts = written_once(parts)
    totals = _totals(whole.unionByName(parts), file_b)
    columns = _result_schema(id_type)[0].names
    whole = _scored(whole, totals, id_type).withColumn("groups", F.col("groups").cast("string")).select(*columns)
    parts = _scored(parts, totals, id_type).repartition("row").sortWithinPartitions("row", "end")
    return whole.unionByName(parts.mapInArrow(_join_parts(id_type, digest), _result_schema(id_type)[0]))


def _result_schema(id_type: T.DataType, **more: T.DataType) -> tuple[T.StructType, pa.Schema]:
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return schema_of(**dict(doc_id=id_type, **{n: T.LongType() for n in numbers}, groups=T.StringType()) | more)


def _block_fields(id_type: T.DataType) -> dict[str, T.DataType]:
    longs = T.ArrayType(T.LongType())
    return dict(
        pairs=longs, counts=longs, ids=T.ArrayType(id_type), rows=longs, ends=longs, n_a=longs, n_b=longs,
        n_links=longs, groups=T.ArrayType(T.BinaryType()), links=T.BinaryType(),
    )


FRAGMENT_FIELDS = dict(
    head_a=T.BinaryType(), head_b=T.BinaryType(), tail_a=T.BinaryType(), tail_b=T.BinaryType(),
    closed_a=T.ArrayType(T.BinaryType()), closed_b=T.ArrayType(T.BinaryType()),
)


def _part_fields(id_type: T.DataType) -> dict[str, T.DataType]:
    return dict(id=id_type, row=T.LongType(), part=T.LongType(), parts=T.LongType(), **FRAGMENT_FIELDS)


def _packed(f: Fragment) -> tuple:
    closed = [None, None] if f.closed is None else [[c[side].tobytes() for c in f.closed] for side in (0, 1)]
    return *(x.tobytes() for x in (*f.head, *f.tail)), *closed


def _unpacked(head_a, head_b, tail_a, tail_b, closed_a, closed_b) -> Fragment:
    read = lambda a, b: Tokens(*(np.frombuffer(x, np.int64).reshape(-1, 2) for x in (a, b)))
    closed = None if closed_a is None else [read(a, b) for a, b in zip(closed_a, closed_b)]
    return Fragment(read(head_a, head_b), closed, read(tail_a, tail_b))


def _align_whole(file_a: str, file_b: str, digest: bool, arrow: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _shared(file_a, file_b)
        block = Block(runs)

        def flushed() -> pa.RecordBatch:
            runs.learn()
            return batch_of(([x] for x in block.columns(digest)), arrow)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                text = text.as_py()
                words = BETWEEN_WORDS.split(text) if text and runs.vocabularies.comparable(text) else []
                block.add((doc_id.as_py(), None, None), runs.of(words))
                if block.size >= BLOCK_WORDS:
                    yield flushed()
                    if len(runs.number) > REMEMBERED_WORDS:
                        runs.clear()
                    block = Block(runs)
        if block.docs:
            yield flushed()

    return align


def _cut_long_texts(docs: DataFrame, id_type: T.DataType, file_a: str, file_b: str) -> DataFrame:
    """Long texts as rows of one range each, dealt to all tasks."""
    schema, arrow = schema_of(
        id=id_type, row=T.LongType(), part=T.LongType(), parts=T.LongType(), text=T.StringType(),
        start=T.LongType(), low=T.LongType(), high=T.LongType(),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _shared(file_a, file_b).vocabularies
        for batch in batches:
            for doc_id, text, row in zip(*batch.columns):
                text = text.as_py()
                # What cannot be compared goes on as one range without words.
                found = list(ranges(text, RANGE)) if vocabularies.comparable(text) else [("", 0, 0, 0)]
                rows = [(doc_id.as_py(), row.as_py(), i, len(found), *r) for i, r in enumerate(found)]
                yield batch_of(zip(*rows), arrow)

    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, schema).repartition("row", "part")


def _aligned_range(
    runs: Runs, doc_id, row: int, part: int, parts: int, text: str, start: int, low: int, high: int
) -> tuple[Block, tuple, Fragment]:
    """The words within a range, and the fragment of those at its ends."""
    found, inner, end = NOTHING, [], low
    if text:
        words = BETWEEN_WORDS.split(text[1:])
        taken = lambda word, at: fragment(runs.vocabularies.tokens(word, at).split(high)[0].split(low)[1])
        found = taken(words[0], start)
        if len(words) > 1:
            inner = words[1:-1]
            end = start + len(text.encode()) - len(words[-1].encode()) - 1
            found = combine(combine(found, BOUNDARY), taken(words[-1], end))
    block = Block(runs)
    # Where the inner words end tells their place among the other groups.
    block.add((doc_id, row, end), runs.of(inner))
    return block, (doc_id, row, part, parts), found


def _align_parts(file_a: str, file_b: str, arrow: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _shared(file_a, file_b)
        for batch in batches:
            for at in range(0, batch.num_rows, RANGES_AT_ONCE):
                rows = [_aligned_range(runs, *row.values()) for row in batch.slice(at, RANGES_AT_ONCE).to_pylist()]
                runs.learn()
                columns = ((*block.columns(False), *place, *_packed(found)) for block, place, found in rows)
                yield from (batch_of(([x] for x in row), arrow) for row in columns)
                if len(runs.number) > REMEMBERED_WORDS:
                    runs.clear()

    return align


def _combined(parts: DataFrame) -> DataFrame:
    """One fragment per long text: those of neighbouring ranges are combined level by level."""
    level = parts.select("id", "row", "part", *FRAGMENT_FIELDS)
    most = parts.agg(F.max("parts")).first()[0] or 1

    def reduced(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        doc_id, row, part, *_ = rows.slice(0, 1).to_pylist()[0].values()
        whole = reduce(combine, (_unpacked(*r.values()) for r in rows.select(list(FRAGMENT_FIELDS)).to_pylist()))
        return pa.Table.from_batches([batch_of(([x] for x in (doc_id, row, part // FAN, *_packed(whole))), rows.schema)])

    while most > 1:
        level = level.groupBy("row", F.expr(f"part div {FAN}")).applyInArrow(reduced, level.schema)
        most = -(-most // FAN)
    return level


def _align_seams(file_a: str, file_b: str, arrow: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _shared(file_a, file_b).vocabularies
        for batch in batches:
            for columns in zip(*batch.columns):
                doc_id, row, _, *found = (c.as_py() for c in columns)
                # The text starts and ends where a token of each vocabulary does.
                closed = combine(combine(BOUNDARY, _unpacked(*found)), BOUNDARY).closed
                if closed:
                    runs = Runs(vocabularies)
                    runs.add(
                        *(np.concatenate([c[side][:, 0] for c in closed]) for side in (0, 1)),
                        np.array([(len(c.a), len(c.b)) for c in closed]),
                    )
                    block = Block(runs)
                    for i, c in enumerate(closed):
                        block.add((doc_id, row, int(c.a[-1, 1])), np.array([i]))
                    yield batch_of(([x] for x in block.columns(False)), arrow)

    return align


def _totals(blocks: DataFrame, file_b: str) -> DataFrame:
    """Every linked pair of the corpus: ``pair, total, best``, the latter telling whether
    it is the commonest of its token of B.

    Blocks send each of their distinct pairs once, so what is shuffled are pairs per
    block, not links, and totals are at most as many as pairs of vocabulary entries.
    """
    totals = written_once(blocks.select(_pairs_of()).groupBy("pair").agg(F.sum("n").alias("total")))
    of_b = Window.partitionBy(F.col("pair") % _size(file_b))
    return totals.withColumn("best", F.col("total") == F.max("total").over(of_b))


def _pairs_of():
    return F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("counts").alias("n")))


def _scored(blocks: DataFrame, totals: DataFrame, id_type: T.DataType) -> DataFrame:
    """Documents, or parts of them, with the corpus-wide counts of their links."""
    known = blocks.select("block", _pairs_of()).join(totals, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pair", "total", "best"))).alias("known")
    )
    known = known.select("block", F.col("known.total").alias("totals"), F.col("known.best").alias("best"))
    schema, arrow = _result_schema(id_type, groups=T.BinaryType(), row=T.LongType(), end=T.LongType())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                ids, rows, ends, n_a, n_b, n_links, groups, links, totals, best = (c.as_py() for c in row)
                n_a, n_b, n_links = map(np.array, (n_a, n_b, n_links))
                links = np.frombuffer(zstandard.decompress(links), _width(len(totals or [])))
                at = _starts(n_links)
                summed = lambda values: np.diff(_starts(np.array(values or [], np.int64)[links])[at])
                numbers = n_a, n_b, n_a + n_b - n_links, n_links, summed(best), summed(totals)
                yield batch_of((ids, *numbers, groups, rows, ends), arrow)

    names = ["ids", "rows", "ends", "n_a", "n_b", "n_links", "groups", "links"]
    return blocks.join(known, "block", "left").select(*names, "totals", "best").mapInArrow(score, schema)


def _size(file_b: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=file_b).get_piece_size()


def _join_parts(id_type: T.DataType, digest: bool):
    """Adds up the parts of each long text, which arrive in order."""
    arrow = _result_schema(id_type)[1]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, held = None, None

        def result() -> pa.RecordBatch:
            doc_id, numbers, written = held
            groups = written.hexdigest() if digest else b"".join(written)[:-1].decode()
            return batch_of(([x] for x in (doc_id, *numbers, groups if numbers[0] else "")), arrow)

        for batch in batches:
            for values in zip(*batch.columns):
                doc_id, *numbers, groups, of_row, _ = (v.as_py() for v in values)
                if of_row != row:
                    if held:
                        yield result()
                    row, held = of_row, [doc_id, np.zeros(len(numbers), np.int64), hashlib.sha256() if digest else []]
                    separator = b""
                held[1] += numbers
                groups = zstandard.decompress(groups)
                if digest and groups:  # without the mark after the text's last group
                    held[2].update(separator + groups[:-1])
                    separator = b";"
                elif groups:
                    held[2].append(groups)
        if held:
            yield result()

    return join
