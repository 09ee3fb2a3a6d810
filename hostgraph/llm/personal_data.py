"""Finding and removing personal data, and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by their form.  A word that
stands beside one of them, such as its owner's name, may reveal it even after it is gone.
How much it reveals is estimated from the whole corpus: the pointwise mutual information
of word and value, as a share of the value's own information.  It is 1 for a word that never
occurs without the value.  Words above a threshold that occur mostly beside the value are
generalised or removed too, wherever they stand in the corpus, as they reveal the value
without standing beside it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.llm.batches import batch_of, schema_of
from hostgraph.session import written_once

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans of revealing words.
TERM = "term"
#: Words looked at on each side of a value, within so many characters.
NEAR, REACH = 4, 100
#: Share of a value's information from which on a word reveals it.
DISCLOSURE = 0.9
#: Share of a word's occurrences that must be beside the value.  It does not depend on the
#: size of the corpus, so ordinary words are kept however rare the value is.
CERTAINTY = 0.5
#: Different texts in which word and value must occur together.
SUPPORT = 3
#: Words are counted if their hash is that of some word in question: at most so many numbers.
HASHES = 1 << 16
#: Different words kept in memory at a time.
COUNTED = 500_000
#: Size of the filter for words that may be revealing.
BITS = 1 << 26
#: Bits in one of Spark's bitmaps.
BITMAP = 1 << 15

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Looks left and right of every @, which takes linear time on any text."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        before = text[free:at]
        length = len(before) - len(before.rstrip(LOCAL_PART))
        free = at + 1
        if length and (domain := DOMAIN.match(text, free)):
            free = domain.end()
            yield "email", at - length, free


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def find_values(text: str) -> list[Span]:
    """``(kind, start, end)`` of all personal data, by kind and then by place."""
    spans = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def words_beside(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Places of the words next to a value, without any that the reach cuts off."""
    low, high = max(0, start - REACH), min(len(text), end + REACH)
    left = [m.span() for m in WORD.finditer(text, low, start) if m.start() > low or not low]
    right = [m.span() for m in WORD.finditer(text, end, high) if m.end() < high or high == len(text)]
    return left[-NEAR:] + right[:NEAR]


def _mentions(text: str, spans: list[Span]) -> Iterator[dict]:
    for kind, start, end in spans:
        words = [
            (a, b) for a, b in words_beside(text, start, end) if all(b <= s or e <= a for _, s, e in spans)
        ]
        terms = [text[a:b].lower() for a, b in words]
        value = f"{kind}:{text[start:end]}".encode()
        yield {"value": hashlib.md5(value).digest(), "terms": terms}


def _word_counts(text: DataFrame, hashes: set[int]) -> DataFrame:
    """``term, n`` of the words with one of the hashes; the empty term counts all words."""
    schema, arrow = schema_of(term=T.StringType(), n=T.LongType())

    def rows(counts: Counter) -> pa.RecordBatch:
        found = [(w, n) for word, n in counts.items() if zlib.crc32((w := word.lower()).encode()) % HASHES in hashes]
        return batch_of(zip(*found, ("", counts.total())), arrow)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall(text.as_py() or ""))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return text.mapInArrow(count, schema).groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(
    mentions: DataFrame, text: DataFrame, disclosure: float, support: int, certainty: float
) -> DataFrame:
    """``term``: all words that reveal a value they stand beside somewhere."""
    values = mentions.groupBy("value").agg(F.count("*").alias("n_value"))
    together = (
        mentions.select("value", "key", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("value", "term", "key")
        .agg(F.count("*").alias("n"))
        .groupBy("value", "term")
        .agg(F.sum("n").alias("n_both"), F.count("*").alias("texts"))
    )
    together = written_once(together.where(F.col("texts") >= support))
    code = F.crc32(F.col("term").cast("binary")) % HASHES
    hashes = {r.code for r in together.select(code.alias("code")).distinct().collect()}
    counts = written_once(_word_counts(text, hashes))
    words = counts.where("term = ''").first()
    total = F.lit(float(words.n if words else 0))
    information = F.log(total / F.col("n_value"))
    mutual = F.log(F.col("n_both") * total / (F.col("n_value") * F.col("n")))
    return (
        together.join(values, "value")
        .join(counts, "term")
        .where((mutual >= disclosure * information) & (F.col("n_both") >= certainty * F.col("n")))
        .select("term")
        .distinct()
    )


def _filter_of(terms: DataFrame) -> bytes:
    """A bit for the hash of each term; the size does not depend on their number."""
    code = F.crc32(F.col("term").cast("binary")) % BITS + 1
    parts = terms.groupBy(F.bitmap_bucket_number(code).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(code)).alias("bits")
    )
    bits = bytearray(BITS // 8)
    for r in parts.collect():
        bits[(r.part - 1) * BITMAP // 8 : r.part * BITMAP // 8] = r.bits
    return bytes(bits)


def _occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``key, term, start, end`` of the terms in all of ``key, text``, outside of values."""
    schema, arrow = schema_of(key=T.StringType(), term=T.StringType(), start=T.LongType(), end=T.LongType())
    bits = _filter_of(terms)

    def may_reveal(word: str) -> int:
        code = zlib.crc32(word.lower().encode()) % BITS
        return bits[code // 8] >> code % 8 & 1

    def places(text: str, words: set[str]) -> Iterator[tuple[str, int, int]]:
        taken = bytearray(len(text))
        for _, start, end in find_values(text):
            taken[start:end] = b"\1" * (end - start)
        for m in WORD.finditer(text):
            if m[0] in words and not any(taken[m.start() : m.end()]):
                yield m[0].lower(), *m.span()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = set()
        for batch in batches:
            for key, text in zip(*batch.columns):
                text = text.as_py() or ""
                new = set(WORD.findall(text)) - harmless
                words = {w for w in new if may_reveal(w)}
                if words and (rows := [(key, *p) for p in places(text, words)]):
                    yield batch_of(zip(*rows), arrow)
                harmless |= new - words
                if len(harmless) > COUNTED:
                    harmless.clear()

    return texts.mapInArrow(find, schema).distinct().join(terms, "term")


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def find_personal_data(
    docs: DataFrame,
    disclosure: float = DISCLOSURE,
    support: int = SUPPORT,
    certainty: float = CERTAINTY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Personal data of every whole text: ``doc_id, key, spans, terms``.

    ``spans`` are structs of ``kind, start, end``, by kind and place, in code points with
    the end outside; ``terms`` are those of revealing words, also in texts without the
    value.  ``key`` is the text's, see :func:`text_key`.

    A null text is empty.  Each repeated row gives a row, null ids stay null, other columns
    are ignored, and an empty table gives no rows.
    """
    schema = T.StructType.fromDDL(
        "spans array<struct<kind: string, start: long, end: long>>,"
        "mentions array<struct<value: binary, terms: array<string>>>"
    )
    schema, arrow = schema_of(
        doc_id=docs.schema[id_col].dataType, key=T.StringType(), **{f.name: f.dataType for f in schema}
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, mentions = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                found = find_values(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                mentions.append(list(_mentions(text, found)))
            yield batch_of((batch.column(0), batch.column(1), spans, mentions), arrow)

    text = F.col(text_col)
    found = written_once(docs.select(F.col(id_col), text_key(text), text).mapInArrow(find, schema))
    mentions = found.select("key", F.inline("mentions"))
    revealing = written_once(revealing_terms(mentions, docs.select(text), disclosure, support, certainty))
    term = F.struct(F.lit(TERM).alias("kind"), "start", "end")
    terms = (
        _occurrences(docs.select(text_key(text), text), revealing)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(term)).alias("terms"))
    )
    nothing = F.array().cast(terms.schema["terms"].dataType)
    return found.join(terms, "key", "left").select(
        "doc_id", "key", "spans", F.coalesce("terms", nothing).alias("terms")
    )


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def sanitised(text: str, spans: str) -> str:
    """``text`` with the values in ``spans`` replaced by their kind, revealing numbers by
    ``<number>``, and other revealing words removed."""
    parts, at = [], 0
    places = [(int(start), int(end), kind) for kind, start, end in (s.split(":") for s in spans.split(","))]
    for start, end, kind in sorted(places):
        if start >= at:
            general = "<number>" if text[start:end].isdigit() else ""
            parts += text[at:start], general if kind == TERM else f"<{kind}>"
        at = max(at, end)
    return "".join([*parts, text[at:]])


def remove_personal_data(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with personal data and the words that reveal it taken out of the texts.

    Texts without any stay as they are, null ones too, and so do all other columns and
    repeated rows.  ``options`` are those of :func:`find_personal_data`.
    """
    found = find_personal_data(docs.select(F.lit(0).alias("doc_id"), text_col), text_col=text_col, **options)
    spans = (
        found.select(F.col("key").alias("__key"), written_spans(F.concat("spans", "terms")).alias("__spans"))
        .where("__spans != ''")
        .distinct()
    )

    @F.pandas_udf("string")
    def clean(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else sanitised(t, s) for t, s in zip(text, spans)], dtype=object)

    return docs.join(spans, text_key(F.col(text_col)) == F.col("__key"), "left").select(
        *(clean(text_col, "__spans").alias(c) if c == text_col else docs[c] for c in docs.columns)
    )
