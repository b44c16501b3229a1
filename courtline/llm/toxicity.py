"""Toxicity by a classifier chain of linear models.

Categories are predicted one after another. Each model sees the words of a document and the
probabilities of all earlier categories. For training, these come from models that did not see the
row (out-of-fold predictions), so a later model learns to trust them as far as they deserve.

A word counts by itself and by its first bytes, which catches inflected and compound forms. Which of
these features matter is counted by Spark over all sampled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from courtline.llm.words import Texts, mix, small_pieces, text_bytes

#: Labelled rows that the chain is fitted on, at most.
SAMPLE_ROWS = 10_000

#: Word features that the models use, at most, and documents that must hold each.
FEATURES, MIN_DOCS = 512, 5

#: Parts of the sample that are predicted by models fitted on the others.
FOLDS = 5

#: Lengths in bytes of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6, 7)

#: ASCII letters and all bytes beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, with their text's number."""
    joined = Texts(texts)
    starts, ends, doc = joined.words(LETTERS)
    hashes, owners = [joined.hashes(starts, ends)], [doc]
    for size in BEGINNINGS:
        long = ends - starts > size
        hashes.append(mix(joined.hashes(starts[long], starts[long] + size) + np.uint64(1)))
        owners.append(doc[long])
    return np.concatenate(hashes), np.concatenate(owners)


def presence(texts: list[bytes], vocabulary: np.ndarray) -> np.ndarray:
    """A 0/1 matrix of which vocabulary hashes (sorted) each text holds."""
    found = np.zeros((len(texts), len(vocabulary)), np.float32)
    if len(vocabulary):
        hashes, owners = word_features(texts)
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        found[owners[known], place[known]] = 1
    return found


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 100) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the intercept."""
    x, y = np.column_stack([x, np.ones(len(x))]).astype(np.float32), y.astype(np.float32)
    steepest = np.ones(x.shape[1], np.float32)
    for _ in range(12):  # the largest eigenvalue of x'x bounds the curvature
        steepest = x.T @ (x @ (steepest / max(np.linalg.norm(steepest), 1e-9)))
    rate = np.float32(1 / (0.3 * np.linalg.norm(steepest) + penalty))
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) + penalty * ahead
        new = ahead - rate * slope
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return weights


def _apply(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))


@dataclass
class Chain:
    """Sorted feature hashes, and one weight vector per category in the order of prediction."""

    vocabulary: np.ndarray
    categories: list[str]
    weights: list[np.ndarray]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities: a row per text, a column per category."""
        x = presence(texts, self.vocabulary)
        for weights in self.weights:
            x = np.column_stack([x, _apply(x, weights)])
        return x[:, len(self.vocabulary) :]


def folds_of(rows: list[bytes], folds: int = FOLDS) -> np.ndarray:
    """A fold for each row. Equal rows share one, so no model is asked about a text that it has learnt."""
    return np.array([crc32(row) % folds for row in rows], np.int64)


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """One model per label column; earlier columns feed later ones out of fold."""
    weights = []
    for y in labels.T:
        weights.append(fit_linear(x, y))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = _apply(x[fold == k], fit_linear(x[fold != k], y[fold != k]))
        x = np.column_stack([x, unseen])
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS,
                 doc_id: str = "doc_id", text: str = "text") -> Chain:
    """Fit the chain on ``sample_rows`` labelled documents at most, chosen by a hash of the id.

    ``labels`` has a 0/1 column for each category, in the order in which they are predicted.
    Rows with a null id or label teach nothing.
    """
    sample = (
        labels.select(F.col(doc_id).alias("id"), F.array(*[F.col(c).cast("double") for c in categories]).alias("y"))
        .dropna().where(~F.exists("y", F.isnull)).orderBy(F.xxhash64("id"), "y").limit(sample_rows)
    )
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")

    def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            hashes, owners = word_features(text_bytes(piece, "text"))
            toxic = np.array([max(y) for y in piece.column("y").to_pylist()])
            _, once = np.unique(mix(hashes + owners.astype(np.uint64)), return_index=True)
            values, at = np.unique(hashes[once], return_inverse=True)
            yield pa.record_batch({
                "feature": values.view(np.int64), "n": np.bincount(at, minlength=len(values)),
                "n_toxic": np.bincount(at, toxic[owners[once]], len(values)).astype(np.int64),
            })

    counted = (
        rows.select("text", "y").mapInArrow(distinct_features, "feature long, n long, n_toxic long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where(F.col("n") >= MIN_DOCS)
    )
    share = sample.agg(F.avg(F.array_max("y"))).first()[0] or 0.0
    expected = F.col("n") * share
    lift = F.abs(F.col("n_toxic") - expected) / F.sqrt(expected + 1)
    best = counted.orderBy(lift.desc(), "feature").limit(FEATURES).collect()
    vocabulary = np.sort(np.array([r["feature"] for r in best], np.int64).view(np.uint64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            bits = np.packbits(presence(text_bytes(piece, "text"), vocabulary) > 0, axis=1)
            yield pa.record_batch({"x": pa.array([b.tobytes() for b in bits], pa.binary()), "y": piece.column("y")})

    # Bounded by sample_rows rows of FEATURES bits.
    measured = rows.select("text", "y").mapInArrow(measure, "x binary, y array<double>").toArrow().to_pylist()
    measured.sort(key=lambda r: (r["x"], r["y"]))  # the order of arrival does not matter
    bits = np.frombuffer(b"".join(r["x"] for r in measured), np.uint8).reshape(len(measured), (len(vocabulary) + 7) // 8)
    x = np.unpackbits(bits, axis=1, count=len(vocabulary)).astype(np.float32)
    y = np.array([r["y"] for r in measured], float).reshape(-1, len(categories))
    return Chain(vocabulary, categories, fit_chain(x, y, folds_of([r["x"] for r in measured])))


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """All rows and columns with a probability ``p_<category>`` for each category of the chain.

    Null and empty texts are scored as texts without words. Columns of the same names are replaced.
    """
    names = [f"p_{c}" for c in chain.categories]
    kept = docs.drop(*names)
    schema = StructType([*kept.schema.fields, *[StructField(n, DoubleType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, text):
            scores = chain.score(text_bytes(piece, text)).astype(float)
            yield pa.RecordBatch.from_arrays([*piece.columns, *map(pa.array, scores.T)], [*piece.schema.names, *names])

    return kept.mapInArrow(run, schema)
