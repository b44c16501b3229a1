"""Compressing vectors to short codes: equal parts, each named by its nearest entry in a small codebook.

All arithmetic is on whole numbers, so codes do not depend on how rows are dealt to tasks. Codebooks are
bounded in size and go to every task; sums over vectors are reduced in the tasks before they are shuffled.

The nearest entry is found by Orchard's search. Every entry has a list of all entries by their distance from
it. A search follows the list of the best entry so far, and changes to a better one's list as soon as it
meets it. Entries seen before are skipped. Past twice the current distance none can be nearer, so it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import join_group_totals, write_shared

PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: Steps per unit. Components beyond 65,536 on either side count as that, so squares stay in 64 bits.
SCALE, LARGEST = 4096, 1 << 28


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def nearest_entries(vectors: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest entry, the lower number among equals."""
    between = squared_distances(codebook[:, None], codebook[None])
    lists = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = squared_distances(vectors, codebook[0])
    seen = np.zeros((len(vectors), len(codebook)), bool)
    seen[:, 0] = True
    place, searching = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    while len(searching):
        own = best[searching]
        entry = lists[own, place[searching]]
        place[searching] += 1
        near = between[own, entry] <= 4 * distance[searching]
        new = near & ~seen[searching, entry]
        rows, entries = searching[new], entry[new]
        seen[rows, entries] = True
        found = squared_distances(vectors[rows], codebook[entries])
        better = (found < distance[rows]) | ((found == distance[rows]) & (entries < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], place[rows] = entries[better], found[better], 0
        searching = searching[near & (place[searching] < len(codebook))]
    return best, distance


def usable(vector: str, size: int | None = None) -> Column:
    """Whether a vector can be cut in parts and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.size(vector) == size if size else (F.size(vector) > 0) & (F.size(vector) % PARTS == 0)
    return F.coalesce(finite & length, F.lit(False))


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as (part, row, position) whole numbers."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(whole_numbers(flat).reshape(batch.num_rows, PARTS, -1).transpose(1, 0, 2))


def fit_codebooks(vectors: DataFrame, first: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, position) after all rounds, starting from those of ``first``."""
    books = first

    def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for part, (rows, book) in enumerate(zip(_parts(batch), books, strict=True)):
                entry, _ = nearest_entries(rows, book)
                np.add.at(total[part], entry, rows)
                count[part] += np.bincount(entry, minlength=len(book))
        part, entry, position = np.indices(books.shape).reshape(3, -1)
        yield pa.record_batch({"part": part, "entry": entry, "position": position, "total": total.ravel(), "n": count[part, entry]})

    for _ in range(ROUNDS):
        moved = vectors.mapInArrow(lambda batches, books=books: sums(batches, books), "part long, entry long, position long, total long, n long")
        books = books.copy()
        for r in moved.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            books[r.part, r.entry, r.position] = r.total // r.n
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and position, in decimals joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per usable vector: its code, squared error, and the error of all vectors with its label.

    The vectors with the smallest ids give the first codebooks. Null vectors go, as do those with a null, NaN or
    infinite component, those that cannot be cut in equal parts, and those of another length than the
    vector with the smallest id. Null labels count as one label. Repeated rows count each. An empty table
    gives none. Each code has two hex digits for every part.
    """
    named = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    by_id = [F.col("vec_id").asc_nulls_last(), "vector"]
    start = named.where(usable("vector")).orderBy(*by_id).select("vector").first()
    schema = f"vec_id {named.schema['vec_id'].dataType.simpleString()}, label {named.schema['label'].dataType.simpleString()}, code string, error long"
    if not start:
        empty = rows.sparkSession.createDataFrame([], schema)
        return empty.select("vec_id", "code", "error", F.col("error").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    kept = named.where(usable("vector", len(start.vector)))
    first = np.array([r.vector for r in kept.orderBy(*by_id).select("vector").limit(ENTRIES).collect()])
    first = whole_numbers(first).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    books = fit_codebooks(kept.select("vector"), first)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(part, book) for part, book in zip(_parts(batch), books, strict=True)]
            codes = np.array([entry for entry, _ in found], np.uint8).T
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(d for _, d in found))],
                ["vec_id", "label", "code", "error"],
            )

    coded = write_shared(kept.mapInArrow(encode, schema).withColumn("group", F.struct("label")), "vector-codes")
    totals = join_group_totals(coded, "group", "vec_id", {"label_error": (F.sum("error"), "sum")})
    return totals.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
