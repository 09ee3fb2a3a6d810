"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of the UTF-8 text; the largest
response of each filter in a window goes into a softmax over the languages.  As inputs
are single bytes, a filter is a table with one weight per place and byte, and its
response is a sum of look-ups.  A text's probabilities are the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostgraph.llm.batches import batch_of, schema_of

#: Bytes in a window; the last one of a text is filled with zeros.
WINDOW = 256
WIDTHS = (2, 3, 4)
#: Filters of each width.
FILTERS = 16
#: About how many labelled texts training looks at, one window of each.
SAMPLE = 8000
STEPS = 600
#: Windows that are judged together; their responses then fit into a CPU's cache.
TOGETHER = 64
UNKNOWN = "und"


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class ByteNetwork:
    """The network for ``languages``; :meth:`train` fits it to windows and their labels."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        tables = [rng.normal(0, 0.1, (w, 256, FILTERS)) for w in WIDTHS]
        dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(languages)))
        self.weights = [w.astype(np.float32) for w in (*tables, dense)]

    def _pool(self, windows: np.ndarray, places: list | None = None) -> np.ndarray:
        """Largest response of each filter, and a constant 1; ``places`` gets where it was."""
        pooled = []
        for table in self.weights[:-1]:
            steps = windows.shape[1] - len(table) + 1
            response = table[0].take(windows[:, :steps], axis=0)
            for i in range(1, len(table)):
                response += table[i].take(windows[:, i : i + steps], axis=0)
            if places is not None:
                places.append(response.argmax(axis=1))
            pooled.append(response.max(axis=1))
        return np.concatenate([*pooled, np.ones((len(windows), 1), np.float32)], axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of every language for each row of byte values."""
        parts = [self._pool(windows[i : i + TOGETHER]) for i in range(0, len(windows), TOGETHER)]
        return _softmax(np.concatenate(parts) @ self.weights[-1])

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Minimise cross-entropy with Adam over random batches, in which all languages are as frequent."""
        rng = np.random.default_rng(seed)
        chance = 1 / np.bincount(labels)[labels]
        chance /= chance.sum()
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            pick = rng.choice(len(windows), TOGETHER, p=chance)
            batch, places = windows[pick], []
            pooled = self._pool(batch, places)
            error = _softmax(pooled @ self.weights[-1])
            error[np.arange(len(pick)), labels[pick]] -= 1
            error /= len(pick)
            back = error @ self.weights[-1].T
            gradients = []
            for k, (table, at) in enumerate(zip(self.weights[:-1], places)):
                gradient, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                for i in range(len(table)):
                    seen = np.take_along_axis(batch, at + i, axis=1)
                    np.add.at(gradient[i], (seen, np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients.append(pooled.T @ error)
            for weight, gradient, (mean, square) in zip(self.weights, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weight -= rate * mean / (np.sqrt(square) + 1e-8)


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all texts, and the number of windows of each; an empty text has one."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    joined = b"".join([t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist())])
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW).astype(np.intp), counts


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def even_share(sizes: list[int], room: int) -> int:
    """The most that each group may give if ``room`` is shared evenly and small groups give all."""
    for left, size in zip(range(len(sizes), 0, -1), sorted(sizes)):
        if size * left >= room:
            return max(1, room // left)
        room -= size
    return max(sizes)


def train_languages(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", sample: int = SAMPLE
) -> ByteNetwork:
    """Fit a network to about ``sample`` of the labelled texts, a window of each.

    Every language is taught, however rare: the sample is shared evenly among all of them,
    and has at least one text of each.  Texts and windows are chosen by hash, and repeated
    rows teach once.  Rows without a label or a letter teach nothing.
    """
    text, order = F.col(text_col), F.xxhash64(*map(F.col, labelled.columns))
    room = F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1
    windows = labelled.where(F.col(lang_col).isNotNull() & has_letter(text)).select(
        F.col(lang_col).alias("lang"),
        F.substring(text, F.pmod(order, room).cast("int") + 1, F.lit(WINDOW)).alias("window"),
        order.alias("order"),
    )
    sizes = windows.groupBy("lang").agg(F.approx_count_distinct("order").alias("texts"), F.min("order").alias("first"))
    found = [(r.lang, max(1, r.texts), r.first) for r in sizes.collect()]
    if not found:
        return ByteNetwork([])
    share = even_share([texts for _, texts, _ in found], sample)
    # Twice the share of hashes that is needed: few windows leave the tasks, however many texts there are.
    highest = [
        (lang, max(first, (2**64 - 1) * min(2 * share, texts) // texts - 2**63)) for lang, texts, first in found
    ]
    limits = labelled.sparkSession.createDataFrame(highest, "lang string, highest long")
    rows = windows.join(F.broadcast(limits), "lang").where("order <= highest").select("lang", "order", "window")
    by_language = groupby(sorted(rows.distinct().collect()), lambda r: r.lang)
    chosen = [r for _, own in by_language for r in islice(own, share)]
    languages = sorted({r.lang for r in chosen})
    network = ByteNetwork(languages)
    windows, _ = windows_of([r.window.encode()[:WINDOW] for r in chosen])
    network.train(windows, np.array([languages.index(r.lang) for r in chosen]))
    return network


def identify_languages(
    docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is the probability of the language.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text if the network was taught no language.
    Each repeated row gives a row, null ids stay null, other columns are ignored, and
    an empty table gives no rows.
    """
    schema, arrow = schema_of(
        doc_id=docs.schema[id_col].dataType, lang_pred=T.StringType(), score=T.DoubleType()
    )

    def judge(texts: list[bytes | None]) -> Iterator[tuple[str, float]]:
        windows, counts = windows_of([t or b"" for t in texts])
        chances = np.add.reduceat(network.probabilities(windows), np.cumsum(counts) - counts)
        chances /= counts[:, None]
        for text, best, row in zip(texts, chances.argmax(axis=1), chances):
            yield (UNKNOWN, 0.0) if text is None else (network.languages[best], min(1.0, float(row[best])))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                ids, texts = batch.slice(at, TOGETHER).columns
                found = judge(texts.to_pylist()) if network.languages else [(UNKNOWN, 0.0)] * len(ids)
                yield batch_of((ids, *zip(*found)), arrow)

    text = F.col(text_col)
    lettered = F.when(has_letter(text), text.cast("binary"))
    return docs.select(F.col(id_col), lettered.alias("text")).mapInArrow(identify, schema)
