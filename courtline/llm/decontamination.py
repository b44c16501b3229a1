"""Finding benchmark passages in documents, also where they were edited.

A copy within the allowed edits keeps some run of words of the item unchanged, so only places that share such a run
with an item are looked at. Around each, the text is compared with the item in a window of the item's size:

1. From the run on, or from it back, whichever side of the item is longer, the CGK random walk embeds the words: it
   repeats a word or moves on, as a random bit of step and word says. So a small edit distance becomes a small
   Hamming distance.
2. Bit sampling hashes two steps of the embedding. An item and its copy agree in some repetition with high
   probability. How many it takes for the wanted recall is found by a rehearsal on made-up copies of the
   item's size with all the edits that are allowed.
3. Places that agree are verified by the exact edit distance, wherever in the window the copy begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtline.llm.words import Texts, mix, small_pieces, text_bytes

#: Edits allowed per word of an item.
MAX_EDITS = 0.2

#: Share of copies with that many edits to be found; and the most repetitions that are tried for it.
RECALL, MOST_REPEATS = 0.985, 64

#: Sampled steps in each repetition, out of this many at most.
SAMPLES, MOST_STEPS = 2, 16

#: Bits of a run's hash by which places are sorted out first.
FILTER_BITS = 20

#: Items held in memory at a time; a larger benchmark takes several passes over the documents.
BLOCK_ITEMS = 20_000

#: Digits, ASCII letters and all bytes beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def _expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ranges first[i] .. first[i] + count[i] - 1, one after another."""
    return np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words."""
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(31) + words[k : k + n])
    return runs


def walk_keys(words: np.ndarray, at: np.ndarray, ahead: np.ndarray, keys: np.ndarray, steps: int, repeat: int) -> np.ndarray:
    """An LSH key for each place: its own of ``keys`` and sampled steps of the CGK walk from ``at``, ahead or back."""
    sampled = np.random.default_rng([steps, repeat]).permutation(steps)[:SAMPLES]
    at, move = at.copy(), np.where(ahead, 1, -1)
    keys = mix(keys + ahead.astype(np.uint64) + np.uint64(repeat))
    for step in range(int(sampled.max(initial=-1)) + 1):
        word = np.where((at >= 0) & (at < len(words)), words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
        if step in sampled:
            keys = mix(keys * np.uint64(31) + word)
        salt = np.uint64((repeat * 100_003 + step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        at += move * (mix(word ^ salt) >> np.uint64(63)).astype(np.int64)
    return keys


def edit_distances(items: np.ndarray, windows: np.ndarray, size: int, anywhere: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Edits from each item row (``size`` words) to the best beginning of its window, and that length.

    With ``anywhere``, to the best stretch in its window, and where it ends.
    """
    width = windows.shape[1]
    steps = np.arange(width + 1)
    row = np.repeat(steps[None] * (not anywhere), len(items), 0)
    for k in range(size):
        new = np.empty_like(row)
        new[:, 0] = k + 1
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (windows != items[:, k : k + 1]))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    best = row.argmin(1)
    return row[np.arange(len(row)), best], best


class Places:
    """The runs of words of some items, with LSH keys of what surrounds them."""

    def __init__(self, words: np.ndarray, first: np.ndarray, sizes: np.ndarray, run: int, steps: int, repeats: int):
        count = sizes - run + 1
        self.run, self.steps = run, steps
        item, at = np.repeat(np.arange(len(sizes)), count), _expand(first, count)
        place = at - first[item]
        ahead = 2 * place <= sizes[item] - run
        runs = _runs(words, run)[at]
        self.known = [np.unique(runs[ahead == side]) for side in (False, True)]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)  # most places of a text end here
        self.maybe[runs >> np.uint64(64 - FILTER_BITS)] = True
        self.keys = []
        for repeat in range(repeats):
            keys = walk_keys(words, np.where(ahead, at + run, at - 1), ahead, runs, steps, repeat)
            order = np.argsort(keys, kind="stable")
            self.keys.append((keys[order], item[order], place[order]))

    def candidates(self, words: np.ndarray, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each repetition, items and where they would begin in the words, whose runs have these hashes."""
        maybe = np.flatnonzero(self.maybe[runs >> np.uint64(64 - FILTER_BITS)])
        hits = [maybe[np.isin(runs[maybe], known)] for known in self.known]
        at, ahead = np.concatenate(hits), np.repeat([False, True], [len(h) for h in hits])
        start = np.where(ahead, at + self.run, at - 1)
        for repeat, (keys, items, places) in enumerate(self.keys):
            own = walk_keys(words, start, ahead, runs[at], self.steps, repeat)
            low = np.searchsorted(keys, own)
            found = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == own)
            count = np.searchsorted(keys, own[found], "right") - low[found]
            rows = _expand(low[found], count)
            yield items[rows], np.repeat(at[found], count) - places[rows]


@cache
def repeats_needed(size: int, run: int, steps: int) -> int:
    """Repetitions that find the wanted share of made-up copies with all edits allowed for items of this size."""
    rng, n = np.random.default_rng(size), 400
    items, edits = rng.integers(1, 1 << 62, (n, size)).astype(np.uint64), int(size * MAX_EDITS)
    texts = []
    for item in items:
        copy = item.tolist()
        for _ in range(edits):
            k, change = rng.integers(len(copy)), rng.integers(3)  # one word more, less or other
            copy[k : k + (change > 0)] = [] if change == 1 else [int(rng.integers(1, 1 << 62))]
        texts.append(np.array([*copy, *rng.integers(1, 1 << 62, MOST_STEPS)], np.uint64))
    found, words = np.full(n, MOST_REPEATS), np.concatenate(texts)
    places = Places(items.ravel(), np.arange(n) * size, np.full(n, size), run, steps, MOST_REPEATS)
    for repeat, (which, _) in enumerate(places.candidates(words, _runs(words, run))):
        found[which] = np.minimum(found[which], repeat)
    return min(int(np.sort(found)[int(np.ceil(RECALL * n)) - 1]) + 1, MOST_REPEATS)


class Items:
    """Benchmark items ready for search."""

    def __init__(self, ids: list[int | None], texts: list[bytes]):
        joined = Texts(texts)
        starts, ends, owner = joined.words(WORD_BYTES)
        self.ids, self.words = ids, joined.hashes(starts, ends)
        self.sizes = np.bincount(owner, minlength=len(ids))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.edits = (self.sizes * MAX_EDITS).astype(np.int64)
        # Of edits + 1 stretches between edits, one holds at least this many words.
        run = np.clip((self.sizes - self.edits) // (self.edits + 1), 1, 4)
        # Half of an item's other words stand on the longer side of a run. Steps are a power of two, to have few kinds.
        # With less than four, the run alone is the key.
        steps = np.minimum(2 ** np.log2(np.maximum((self.sizes - run) // 2, 1)).astype(np.int64), MOST_STEPS)
        steps[steps < 4] = 0
        self.places = []
        for kind in np.unique(np.column_stack([run, steps])[self.sizes > 0], axis=0).tolist():
            which = np.flatnonzero((run == kind[0]) & (steps == kind[1]) & (self.sizes > 0))
            repeats = repeats_needed(int(self.sizes[which].min()), *kind) if kind[1] else 1
            self.places.append((which, Places(self.words, self.first[which], self.sizes[which], *kind, repeats)))

    def search(self, texts: list[bytes]) -> np.ndarray:
        """Verified copies as rows of text number, item number, first word, words and edits."""
        joined = Texts(texts)
        starts, ends, owner = joined.words(WORD_BYTES)
        found = [np.zeros((0, 5), np.int64)]
        if not len(starts) or not self.places:
            return found[0]
        words = joined.hashes(starts, ends)
        text_end = np.cumsum(np.bincount(owner, minlength=len(texts)))
        text_start = np.concatenate([[0], text_end[:-1]])
        pairs = [np.zeros((0, 3), np.int64)]
        runs = {size: _runs(words, size) for size in {places.run for _, places in self.places}}
        for which, places in self.places:
            for items, start in places.candidates(words, runs[places.run]):
                items = which[items]
                # Inserted and dropped words shift the beginning. One window covers neighbouring beginnings.
                middle = np.clip(start + self.sizes[items] // 2, 0, len(words) - 1)
                pairs.append(np.column_stack([items, start // (self.edits[items] + 1), owner[middle]]))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        for size in np.unique(self.sizes[pairs[:, 0]]):
            of_size, most = pairs[self.sizes[pairs[:, 0]] == size], int(size * MAX_EDITS)
            width = np.arange(size + 3 * most + 1)
            for item, block, doc in (np.split(of_size[k : k + 2048], 3, axis=1) for k in range(0, len(of_size), 2048)):
                places = block * (most + 1) - most + width
                inside = (places >= text_start[doc]) & (places < text_end[doc])
                window = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
                own = self.words[self.first[item] + np.arange(size)]
                edits, end = edit_distances(own, window, size, anywhere=True)
                good = np.flatnonzero(edits <= most)
                # From the end back, the same number of edits leads to the beginning.
                back = np.take_along_axis(window[good], np.maximum(end[good, None] - 1 - np.arange(size + most), 0), 1)
                back[end[good, None] - 1 - np.arange(size + most) < 0] = 0
                edits, length = edit_distances(own[good, ::-1], back, size)
                first = places[good, 0] + end[good] - length - text_start[doc[good, 0]]
                found.append(np.column_stack([doc[good, 0], item[good, 0], first, length, edits]))
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows[:, 2], rows[:, 4], rows[:, 1], rows[:, 0]))]  # the best copy first
        return rows[np.unique(rows[:, :2], axis=0, return_index=True)[1]]


def item_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[Items]:
    """The benchmark in blocks of about BLOCK_ITEMS items; items without words match nothing."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        yield Items([r["id"] for r in rows], [r["text"].encode() for r in rows])


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds a copy of.

    ``first_word`` and ``n_words`` place the best copy, ``edits`` counts its changed words. Words are runs
    of letters and digits, whatever their case. Null and empty texts hold no copy.
    """
    schema = StructType([StructField(n, LongType()) for n in ("doc_id", "item_id", "first_word", "n_words", "edits")])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = rows.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for piece in small_pieces(batches, "text"):
                hits = items.search(text_bytes(piece, "text"))
                ids, names = piece.column(0).take(pa.array(hits[:, 0])), [items.ids[i] for i in hits[:, 1]]
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.int64()), *map(pa.array, hits[:, 2:].T)], schema.names)

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all columns."""
    for items in item_blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for piece in small_pieces(batches, text):
                clean = np.ones(piece.num_rows, bool)
                clean[items.search(text_bytes(piece, text))[:, 0]] = False
                yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
