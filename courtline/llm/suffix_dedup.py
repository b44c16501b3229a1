"""Removing long passages that stand more than once in a corpus, by sorting suffixes that hashes compare.

A byte goes if it lies in any string of ``WINDOW`` bytes that also starts anywhere else. Suffixes from every byte
of a corpus would be too many to sort, so:

1. In each window the smallest hash of ``GRAM`` bytes is its anchor. Equal windows have equal anchors, at the
   same place. Neighbouring windows share one, and form a run.
2. A filter of fixed size keeps the runs whose anchor may stand in the corpus twice; most runs end here.
3. Runs with the same bytes are reduced to one on the mappers. If there were two, all of it is repeated.
4. Different runs with one anchor meet in a task. They are merge-sorted by the text from the anchor on, and by the text
   before it read backwards. To compare two, a binary search over prefix hashes finds how far they agree. From both
   orders follow the few pairs that can have the longest common stretch; their bytes are compared, so a
   hash collision removes nothing.
5. An anchor of very many different runs, such as a common line, would fill one task. Its windows are counted one by one instead, by
   128-bit digests, and spread over all tasks.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import join_group_totals, row_key, write_shared
from courtline.llm.words import Texts, small_pieces, text_bytes

WINDOW, GRAM = 400, 64

#: Bits of the anchor filter, 16 MB whatever the input. In a corpus of many more anchors it lets more runs pass.
SLOTS = 1 << 27

#: Text bytes worked on at a time; each takes some 100 bytes of memory.
PIECE = 1 << 20

#: Runs that are sorted together, on average. Windows of an anchor with more different runs are counted by digest.
SORT_RUNS = 2000


def anchor_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, and anchor, of each run of windows with one anchor."""
    n = len(texts.data)
    if n <= WINDOW:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - GRAM + 1)
    bits = np.uint64(n.bit_length())
    # Hash first, then position: of equal hashes the leftmost is the smallest.
    ranked = texts.hashes(at, at + GRAM) >> bits << bits | at.astype(np.uint64)
    width = WINDOW - GRAM + 1
    blocks = np.full(-(-len(at) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(at)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - WINDOW + 1)
    anchor = (np.minimum(behind[starts], ahead[starts + width - 1]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = starts + WINDOW < np.repeat(texts.ends, texts.ends - texts.starts)[: len(starts)]
    anchor[~inside] = -1
    edges = np.flatnonzero(np.diff(anchor, prepend=-2, append=-2))
    first, last = edges[:-1], edges[1:] - 1
    real = anchor[first] >= 0
    return first[real], last[real], anchor[first[real]]


class AnchorOrder:
    """Slices of text around their anchors, ordered by what follows the anchor or by what stands before it.

    ``sides`` are the bytes on that side. ``rank`` gives each slice its place among all, where slices with
    one anchor are neighbours.
    """

    def __init__(self, texts: Texts, at: np.ndarray, sides: np.ndarray, anchors: np.ndarray, back: bool):
        self.texts, self.at, self.sides, self.anchors, self.back = texts, at, sides, anchors, back
        self.order = np.argsort(anchors, kind="stable")
        width = 1
        while width < len(at):
            self._merge(width)
            width *= 2
        self.rank = np.empty(len(at), np.int64)
        self.rank[self.order] = np.arange(len(at))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that two slices share from the anchor on this side, by binary search over prefix hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.sides[a], self.sides[b])
        while (low < high).any():
            size = (low + high + 1) // 2
            shift = size if self.back else 0
            one, two = self.at[a] - shift, self.at[b] - shift
            same = self.texts.hashes(one, one + size) == self.texts.hashes(two, two + size)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low

    def _before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether slice a comes before slice b."""
        before = self.anchors[a] < self.anchors[b]
        alike = np.flatnonzero(self.anchors[a] == self.anchors[b])
        a, b = a[alike], b[alike]
        size = self.common(a, b)
        ended = size == np.minimum(self.sides[a], self.sides[b])
        step = np.where(ended, 0, -size - 1 if self.back else size)
        data = self.texts.data
        before[alike] = np.where(ended, self.sides[a] < self.sides[b], data[self.at[a] + step] < data[self.at[b] + step])
        return before

    def _merge(self, width: int) -> None:
        """Merge neighbouring sorted blocks: each slice moves up by those of the other block that come before it."""
        place = np.arange(len(self.order))
        first = place // width % 2 == 0
        other = (place // width + np.where(first, 1, -1)) * width
        low = np.minimum(other, len(place))
        start, high = low.copy(), np.minimum(other + width, len(place))
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) // 2
            own, met = self.order[searching], self.order[middle]
            left = first[searching]
            # Of equal slices, those of the first block stay in front.
            passed = self._before(np.where(left, met, own), np.where(left, own, met)) == left
            low[searching] = np.where(passed, middle + 1, low[searching])
            high[searching] = np.where(passed, high[searching], middle)
            searching = searching[low[searching] < high[searching]]
        merged = np.empty_like(self.order)
        merged[place // (2 * width) * 2 * width + place % width + low - start] = self.order
        self.order = merged


def closest_pairs(after: AnchorOrder, before: AnchorOrder) -> np.ndarray:
    """Pairs of slices such that no other pair agrees further both after and before the anchor.

    Slices are joined to sets, those first that agree furthest after the anchor. When two sets meet, only slices can
    gain that become neighbours in the other order. The smaller set moves, so a slice moves few times.
    """
    left, right = after.order[:-1], after.order[1:]
    alike = np.flatnonzero(after.anchors[left] == after.anchors[right])
    alike = alike[np.argsort(-after.common(left[alike], right[alike]), kind="stable")]
    sets = [[r] for r in before.rank[after.order].tolist()]
    start, end, pairs = list(range(len(sets))), list(range(len(sets))), []
    for k in alike.tolist():
        first, last = start[k], end[k + 1]
        large, small = sets[first], sets[k + 1]
        if len(large) < len(small):
            large, small = small, large
        for x in small:
            at = bisect(large, x)
            pairs += [(x, y) for y in large[max(at - 1, 0) : at + 1]]
            large.insert(at, x)
        sets[first], end[first], start[last] = large, last, first
    return before.order[np.array(pairs, np.int64).reshape(-1, 2)]


def repeated_windows(slices: list[bytes], first: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window start of each slice that another slice holds too, or -1.

    ``first`` is the anchor's place in the slice, and windows are only alike at the same place before
    the same anchor.
    """
    texts = Texts(slices, lower=False)
    at = texts.starts + first
    after = AnchorOrder(texts, at, texts.ends - 1 - at, anchors, back=False)
    before = AnchorOrder(texts, at, first.astype(np.int64), anchors, back=True)
    a, b = closest_pairs(after, before).T
    ahead, behind = after.common(a, b), before.common(a, b)
    long = np.flatnonzero(ahead + behind >= WINDOW)
    low, high = np.full(len(slices), 1 << 40), np.full(len(slices), -1)
    for k in range(0, len(long), 4096):
        chosen = long[k : k + 4096]
        one, two, most = a[chosen], b[chosen], ahead[chosen]
        least = -behind[chosen]
        span = np.arange(least.min(), most.max())
        inside = (span >= least[:, None]) & (span < most[:, None])
        places = np.where(inside, span, 0)
        same = (texts.data[at[one][:, None] + places] == texts.data[at[two][:, None] + places]).all(1)
        for own in (one[same], two[same]):
            np.minimum.at(low, own, first[own] + least[same])
            np.maximum.at(high, own, first[own] + most[same] - WINDOW)
    return np.where(high < 0, -1, low), high


def _anchor_filter(rows: DataFrame) -> np.ndarray:
    """A bit for each slot that at least two anchors hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text", PIECE):
            texts = Texts(text_bytes(piece, "text"), lower=False)
            _, _, anchor = anchor_runs(texts)
            slots, count = np.unique(texts.hashes(anchor, anchor + GRAM) % np.uint64(SLOTS), return_counts=True)
            yield pa.record_batch({"slot": slots.astype(np.int32), "n": np.minimum(count, 2).astype(np.int32)})

    words = (
        rows.select("text").mapInArrow(run, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
        .groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits")).toArrow()
    )  # SLOTS / 64 rows at most
    bits = np.zeros(SLOTS // 64, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def _shared_windows(distinct: DataFrame) -> DataFrame:
    """First and last window start (content, low, high) that runs found once share with other runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                slices = piece["bytes"].to_pylist()
                count = np.array([len(s) - WINDOW + 1 for s in slices])
                owner = np.repeat(np.arange(len(slices)), count)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                digests = [blake2b(s[k : k + WINDOW], digest_size=16).digest() for s, n in zip(slices, count, strict=True) for k in range(n)]
                yield pa.record_batch({
                    "content": piece["content"].take(pa.array(owner)), "once": piece["once"].take(pa.array(owner)),
                    "place": place, "window": pa.array(digests, pa.binary()),
                })

    windows = distinct.select("content", (F.col("n") == 1).alias("once"), "bytes").mapInArrow(run, "content binary, once boolean, place long, window binary")
    shared = join_group_totals(windows, "window", "content", {"runs": (F.count("*"), "sum")}).where("runs > 1 and once")
    return shared.groupBy("content").agg(F.min("place").alias("low"), F.max("place").alias("high"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Repeated byte ranges (key, start, end) of documents with columns ``key`` and ``text``; they may overlap."""
    bits = docs.sparkSession.sparkContext.broadcast(_anchor_filter(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text", PIECE):
            texts = Texts(text_bytes(piece, "text"), lower=False)
            first, last, anchor = anchor_runs(texts)
            hashes = texts.hashes(anchor, anchor + GRAM)
            slot = hashes % np.uint64(SLOTS)
            maybe = (bits.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            first, last, anchor, hashes = first[maybe], last[maybe], anchor[maybe], hashes[maybe]
            owner = np.searchsorted(texts.ends, first, "right")
            data = texts.data.tobytes()
            slices = [data[a : b + WINDOW] for a, b in zip(first, last, strict=True)]
            yield pa.RecordBatch.from_arrays([
                piece.column(0).take(pa.array(owner)), pa.array((first - texts.starts[owner]).astype(np.int32)),
                pa.array((last - first).astype(np.int32)), pa.array((anchor - first).astype(np.int32)), pa.array(hashes.view(np.int64)),
                pa.array([blake2b(s, digest_size=16).digest() for s in slices], pa.binary()), pa.array(slices, pa.binary()),
            ], ["key", "start", "more", "place", "anchor", "content", "bytes"])

    key = docs.schema["key"].dataType.simpleString()
    runs = write_shared(
        docs.select("key", "text").mapInArrow(run, f"key {key}, start int, more int, place int, anchor long, content binary, bytes binary"), "anchor-runs"
    )
    # Stored first, so that Spark knows its size when it chooses the joins.
    common = write_shared(runs.groupBy("anchor").agg(F.count_distinct("content").alias("different")).where(F.col("different") > SORT_RUNS).select("anchor"), "crowded-anchors")
    rare, crowded = (
        runs.join(common, "anchor", how).groupBy("content").agg(
            F.count("*").alias("n"), F.first("anchor").alias("anchor"), F.first("place").alias("place"), F.first("bytes").alias("bytes")
        )
        for how in ("left_anti", "left_semi")
    )
    groups = max(runs.count() // SORT_RUNS, 1)

    def sort(table: pa.Table) -> pa.Table:
        low, high = repeated_windows(table["bytes"].to_pylist(), table["place"].to_numpy(), table["anchor"].to_numpy().view(np.uint64))
        return pa.table({"content": table["content"], "n": table["n"], "low": low, "high": high})

    sorted_runs = rare.withColumn("part", F.pmod("anchor", F.lit(groups))).groupBy("part").applyInArrow(
        sort, "content binary, n long, low long, high long"
    )
    partly = sorted_runs.where("n = 1 and high >= 0").select("content", "low", "high")
    alone = write_shared(partly.unionByName(_shared_windows(crowded)), "partly-repeated")
    narrow = runs.select("key", "start", "more", "content")
    copies = join_group_totals(narrow, "content", "key", {"n": (F.count("*"), "sum")}).where("n > 1")
    return copies.select("key", "start", (F.col("start") + F.col("more") + WINDOW).alias("end")).unionByName(
        narrow.join(alone, "content").select(
            "key", (F.col("start") + F.col("low")).cast("int").alias("start"), (F.col("start") + F.col("high") + WINDOW).cast("int").alias("end")
        )
    )


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its bytes, what was removed, and the remaining bytes.

    ``n_spans`` counts maximal removed ranges. Matches never cross documents. A null text counts as empty, and
    texts below the window's length lose nothing. Rows that repeat id and text are copies of each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    spans = repeated_spans(rows).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text", PIECE):
            texts, removed, n_spans, kept = text_bytes(piece, "text"), [], [], []
            for content, found in zip(texts, piece.column(2).to_pylist(), strict=True):
                at, parts, ranges = 0, [], 0
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if span["start"] > at or not ranges:
                        parts.append(content[at : span["start"]])
                        ranges += 1
                    at = max(at, span["end"])
                kept.append(b"".join([*parts, content[at:]]))
                removed.append(len(content) - len(kept[-1]))
                n_spans.append(ranges)
            yield pa.record_batch({
                "doc_id": piece.column(0), "n_bytes": pa.array(map(len, texts), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
                "kept_sha256": [sha256(k).hexdigest() for k in kept],
            })

    return rows.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
