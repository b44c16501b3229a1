"""A text-quality classifier: histogram gradient-boosted trees over document statistics.

The statistics describe form, not content: character classes, word lengths and repetition. They are
computed for whole texts inside Spark tasks. The trees are fitted on a bounded sample of labelled
rows and flattened into three arrays, so that scoring walks all documents of a batch down a tree at
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from courtline.llm.words import Texts, mix, small_pieces, text_bytes

#: Labelled rows that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000

#: Byte classes: 0 other symbols, 1 lower case, 2 upper case, 3 digits, 4 blanks, 5 line breaks,
#: 6 common punctuation, 7 beyond ASCII.
BYTE_CLASS = np.zeros(256, np.int64)
for _n, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".,;:'\"!?()-", range(128, 256)], 1):
    BYTE_CLASS[list(_bytes)] = _n


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    raw = Texts(texts, lower=False)
    n, size = raw.n, np.maximum(raw.ends - raw.starts - 1, 1)
    of_byte = np.repeat(np.arange(n), raw.ends - raw.starts)
    classes = np.bincount(of_byte * 8 + BYTE_CLASS[raw.data], minlength=8 * n).reshape(n, 8)
    classes[:, 5] -= 1  # the break after each text
    starts, ends, doc = raw.words()
    count = np.bincount(doc, minlength=n)
    words = np.maximum(count, 1)
    length = (ends - starts).astype(float)
    hashes = raw.hashes(starts, ends)
    last = BYTE_CLASS[raw.data[ends - 1]] if len(ends) else np.zeros(0, np.int64)

    def distinct(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
        _, first = np.unique(mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        return np.bincount(owner[first], minlength=n)

    inside = doc[1:] == doc[:-1]
    pairs = (hashes[:-1] * np.uint64(3) + hashes[1:])[inside]
    mean = np.bincount(doc, length, n) / words
    return np.column_stack([
        np.log1p(raw.ends - raw.starts - 1), np.log1p(count), classes / size[:, None], mean,
        np.sqrt(np.maximum(np.bincount(doc, length**2, n) / words - mean**2, 0)),
        np.bincount(doc, last == 0, n) / words, np.bincount(doc, last == 6, n) / words,
        np.bincount(doc, length <= 3, n) / words, distinct(hashes, doc) / words,
        distinct(pairs, doc[1:][inside]) / np.maximum(count - 1, 1),
    ])


@dataclass
class Trees:
    """Complete binary trees of one depth; node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least: float = 5.0) -> Trees:
    """Boost trees on the logistic loss; splits come from histograms of binned statistics.

    ``least`` is the weight added to every sum of second derivatives. Without rows, or with one
    label only, the trees are flat and every score is the (smoothed) share of label 1.
    """
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0) if n else np.zeros((bins - 1, width))
    binned = np.column_stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)]).reshape(n, width)
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    inner, total = 2**depth - 1, np.full(n, start)
    feature = np.zeros((rounds, inner), np.int64)
    threshold, value = np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    for tree in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(2)
                    for v in (slope, curve))
            gain = (g**2 / (h + least) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + least)
                    - g[..., -1:] ** 2 / (h[..., -1:] + least))[..., :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            useful = gain[np.arange(nodes), best] > 1e-6
            at = slice(first, first + nodes)
            feature[tree, at] = best // (bins - 1)
            threshold[tree, at] = np.where(useful, cuts[best % (bins - 1), best // (bins - 1)], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + least)
        total += value[tree, leaf]
    return Trees(feature, threshold, value, start)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id",
                text: str = "text", label: str = "quality") -> Trees:
    """Fit the trees on ``sample_rows`` labelled documents at most, chosen by a hash of the id.

    Rows with a null id or label, and ids without a document, teach nothing.
    """
    sample = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y")).dropna()
        .orderBy(F.xxhash64("id"), "y").limit(sample_rows)
    )
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            yield pa.record_batch({"y": piece.column("y"), "x": pa.array(list(statistics(text_bytes(piece, "text"))), pa.list_(pa.float64()))})

    # Bounded by sample_rows (times the copies of an id) rows of some 20 numbers.
    measured = rows.select("text", "y").mapInArrow(measure, "y double, x array<double>").toArrow()
    width = statistics([b""]).shape[1]
    x = np.array(measured["x"].to_pylist(), float).reshape(-1, width)
    y = measured["y"].to_numpy()
    order = np.lexsort((y, *x.T))  # the order of arrival does not matter
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, trees: Trees, text: str = "text", score: str = "score") -> DataFrame:
    """All rows and columns with a score from 0 to 1; null and empty texts are scored as well.

    A column already named like ``score`` is replaced.
    """
    kept = docs.drop(score)
    schema = StructType([*kept.schema.fields, StructField(score, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, text):
            scores = pa.array(trees.score(statistics(text_bytes(piece, text))))
            yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, score])

    return kept.mapInArrow(run, schema)
