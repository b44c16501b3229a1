"""Finding passages in which a stretch of words repeats over and over, on a grammar of the text.

A run is a stretch of words with a smallest period q: words q apart are equal. Texts of a batch share one grammar:

1. Re-Pair: neighbouring symbols that often stand together become a new symbol, until each text is one symbol.
   All pairs are replaced that no more frequent pair overlaps, so the grammar has few levels.
2. A run crosses the middle of the smallest symbol that holds it whole. So for each different symbol the runs
   over its middle are looked for once: on one side of it stand two periods of such a run, and prefix hashes
   compare them. A binary search over the hashes then finds how far the run goes.
3. They are moved to all places where the symbol stands, and of runs inside each other the longest stays.

Each text is worked on by itself in one task, in time that grows little faster than its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import NOT_SPACE, mix, small_pieces, text_bytes

#: A run has at least this many words, and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4

#: Periods tested at a time.
BLOCK = 1 << 21

_BASE = 0x9E3779B97F4A7C15


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with a blank after each text; and the start, end and text number of each word."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    edge = np.diff(NOT_SPACE[data].view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return data, starts, ends, np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[NOT_SPACE[data]])])
    return packed.dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_up(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A grammar of all texts: where each new symbol stands, its middle and end, and its number."""
    places, middles, ends, rules = ([np.zeros(0, np.int64)] for _ in range(4))
    start, end, next_symbol = np.arange(len(symbols)), np.arange(1, len(symbols) + 1), int(symbols.max(initial=-1)) + 1
    while True:
        inside = owner[1:] == owner[:-1]
        if not inside.any():
            return tuple(np.concatenate(found) for found in (places, middles, ends, rules))
        keys, pair, count = np.unique(symbols[:-1] * next_symbol + symbols[1:], return_inverse=True, return_counts=True)
        # Frequent pairs first, by powers of two; a random order among the others keeps the number of rounds small.
        often = np.frexp(count.astype(np.float64))[1].astype(np.uint64)
        rank = np.empty(len(keys), np.int64)
        rank[np.argsort(often << np.uint64(57) | mix(keys.astype(np.uint64)) >> np.uint64(7), kind="stable")] = np.arange(len(keys))
        rank = np.where(inside, rank[pair], -1)
        around = np.concatenate([[-2], rank, [-2]])
        # Only the pairs of one repeated symbol can have neighbours of equal rank; every second of those is taken.
        fresh = np.flatnonzero(rank != around[:-2])
        offset = np.arange(len(rank)) - np.repeat(fresh, np.diff(fresh, append=len(rank)))
        taken = np.flatnonzero(inside & (rank >= around[:-2]) & (rank >= around[2:]) & (offset % 2 == 0))
        places.append(start[taken])
        middles.append(end[taken])
        ends.append(end[taken + 1])
        used, number = np.unique(pair[taken], return_inverse=True)
        rules.append(next_symbol + number)
        symbols, end = symbols.copy(), end.copy()
        symbols[taken], end[taken] = rules[-1], ends[-1]
        left = np.ones(len(symbols), bool)
        left[taken + 1] = False
        symbols, start, end, owner = symbols[left], start[left], end[left], owner[left]
        next_symbol += len(used)


class Extensions:
    """How far two places of a word sequence agree, by binary search over prefix hashes."""

    def __init__(self, words: np.ndarray):
        factors = np.full(len(words) + 1, _BASE, np.uint64)
        factors[0] = 1
        self.powers = np.multiply.accumulate(factors)
        self.prefix = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.prefix[1:])

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``a`` and from a later place ``b`` are the same."""
        return (self.prefix[a + size] - self.prefix[a]) * self.powers[b - a] == self.prefix[b + size] - self.prefix[b]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, or before both, up to ``most``."""
        low, high = np.zeros_like(a), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.equal(a - shift, b - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def runs_over_middles(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs (symbol, start, end, period) that cross the middle of a symbol, as far as they lie in it."""
    extensions, found = Extensions(words), [np.zeros((4, 0), np.int64)]
    periods = (end - start) // MIN_PERIODS
    periods[end - start < MIN_WORDS] = 0
    total = np.cumsum(periods)
    first = 0
    while first < len(periods):
        last = max(int(np.searchsorted(total, (total[first - 1] if first else 0) + BLOCK, "right")), first + 1)
        symbol = np.repeat(np.arange(first, last), periods[first:last])
        q = np.arange(len(symbol)) - np.repeat(np.cumsum(periods[first:last]) - periods[first:last], periods[first:last]) + 1
        for back in (0, 2):
            a = middle[symbol] - back * q  # two periods after the middle, or before it
            fits = np.flatnonzero((a >= start[symbol]) & (a + 2 * q <= end[symbol]))
            fits = fits[words[a[fits]] == words[a[fits] + q[fits]]]
            fits = fits[extensions.equal(a[fits], a[fits] + q[fits], q[fits])]
            a, own, period = a[fits], symbol[fits], q[fits]
            low = a - extensions.common(a, a + period, a - start[own], back=True)
            high = a + period + extensions.common(a, a + period, end[own] - a - period)
            long = high - low >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([own, low, high, period])[:, long])
        first = last
    return tuple(np.concatenate(found, axis=1))


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """All maximal runs as rows of start, end and smallest period, in this order."""
    place, middle, end, rule = pair_up(words, owner)
    _, one, number = np.unique(rule, return_index=True, return_inverse=True)
    symbol, low, high, period = runs_over_middles(words, place[one], middle[one], end[one])
    order = np.argsort(number, kind="stable")
    count = np.bincount(number, minlength=len(one))
    copies = count[symbol]
    of_run = np.repeat(np.arange(len(symbol)), copies)
    nth = np.arange(len(of_run)) - np.repeat(np.cumsum(copies) - copies, copies)
    moved = place[order[(np.cumsum(count) - count)[symbol[of_run]] + nth]] - place[one][symbol[of_run]]
    runs = np.stack([low[of_run] + moved, high[of_run] + moved, period[of_run]], 1)
    # Runs of one period that lie in a longer one go; then, of equal stretches, the smallest period stays.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    key = runs[:, 2] * (len(words) + 1)
    reach = np.maximum.accumulate(key + runs[:, 1]) if len(runs) else key
    runs = runs[np.concatenate([[True], (key + runs[:, 1])[1:] > reach[:-1]])[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    exact = [np.array_equal(words[a : b - q], words[a + q : b]) for a, b, q in runs[new]]
    return runs[new][np.array(exact, bool)]


def collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, n: int, runs: np.ndarray) -> pa.Array:
    """The texts with one period left of each run, their words joined by single blanks."""
    dropped = np.zeros(len(starts) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    last = np.ones(len(kept), bool)
    last[:-1] = owner[kept[1:]] != owner[kept[:-1]]
    # A word and the byte after it, which becomes a blank; the last word of a text goes without.
    size = ends[kept] - starts[kept] + ~last
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[kept]] += 1
    inside[starts[kept] + size] -= 1
    out = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    out = np.where(NOT_SPACE[out], out, np.uint8(32))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], size, minlength=n).astype(np.int64))])
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(out))


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: number of words, its runs, and its text with one period left of each run.

    ``runs`` lists start (words from 0), length and smallest period of each run of at least six words and four
    periods, by start and period. ``collapsed`` drops words that stand in a run after its first period,
    and joins the others by single blanks. Words stand between ASCII white space. Null and empty texts have no
    words and no runs. Repeated rows count each.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            data, starts, ends, owner = words_of(text_bytes(piece, "text"))
            found = find_runs(word_numbers(data, starts, ends), owner)
            count = np.bincount(owner, minlength=piece.num_rows)
            first = np.cumsum(count) - count
            of = owner[found[:, 0]]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(of, np.arange(piece.num_rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in (found[:, 0] - first[of], found[:, 1] - found[:, 0], found[:, 2])], fields=list(run_type)),
            )
            collapsed = pc.cast(collapse(data, starts, ends, owner, piece.num_rows, found), pa.string())
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(count), lists, collapsed], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
