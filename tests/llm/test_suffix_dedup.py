import collections
import hashlib
import random

import numpy as np

from courtline.llm import suffix_dedup
from courtline.llm.suffix_dedup import cut_repeats
from tests.llm.helpers import documents


def plain_cut(rows, window=400):
    texts = [(t or "").encode() for _, t in rows]
    count = collections.Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    for (number, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if count[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield number, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_cuts_equal_a_count_of_all_windows(spark):
    rng = random.Random(3)

    def prose(n):
        return "".join(rng.choices("abcde é", k=n))

    shared = [prose(n) for n in (399, 400, 405, 700, 1500, 900)]
    rows = []
    for _ in range(60):
        parts = [prose(rng.randrange(300))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(60)
            parts += [passage[cut:] if rng.random() < 0.5 else passage[: len(passage) - cut], prose(rng.randrange(200))]
        rows.append((len(rows), "".join(parts)))
    rows += [(100, None), (101, ""), (102, "ab" * 700), (103, "x" * 400), (104, "y" * 401), (None, shared[4]), (5, shared[5]), (5, shared[5])]
    got = cut_repeats(documents(spark, rows)).collect()
    fields = collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got)
    assert fields == collections.Counter(plain_cut(rows))
    assert cut_repeats(documents(spark, rows).limit(0)).count() == 0


def test_runs_of_a_common_line_are_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(8)
    line, passage = ("".join(rng.choices("abcdefgh ", k=n)) for n in (300, 420))
    rows = []
    for n in range(240):
        before, after = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(2))
        rows.append((n, before + (passage if n % 3 == 0 else line) + after))
        if n % 20 == 1:  # the line with some of the same surroundings
            rows.append((1000 + n, "x" * 50 + before[-70:] + line + after[:60] + "y" * 50))
    sort, most = suffix_dedup.repeated_windows, 50

    def bounded(slices, first, anchors):
        assert max(list(anchors).count(a) for a in set(anchors)) <= most
        return sort(slices, first, anchors)

    monkeypatch.setattr(suffix_dedup, "SORT_RUNS", most)
    monkeypatch.setattr(suffix_dedup, "repeated_windows", bounded)
    got = cut_repeats(documents(spark, rows)).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == set(plain_cut(rows))


def test_shared_windows_of_one_anchor_equal_a_comparison_of_all_places():
    rng = random.Random(2)
    gram = "g" * 30 + "h" * 34
    for _ in range(30):
        # Sides are grown from each other, so that many agree to different lengths.
        sides = [[""], [""]]
        for side in sides * 12:
            side.append(rng.choice(side)[: rng.randrange(320)] + "".join(rng.choices("ab", k=rng.randrange(200))))
        slices, first = [], []
        for _ in range(rng.randrange(1, 40)):
            before, after = (rng.choice(side)[:336] for side in sides)
            text = before[::-1] + gram + after
            if len(text) >= 400 and text.encode() not in slices:
                slices.append(text.encode())
                first.append(len(before))
        anchors = np.array([rng.choice([5, 9]) for _ in slices], np.uint64)
        low, high = suffix_dedup.repeated_windows(slices, np.array(first, np.int64), anchors) if slices else ([], [])
        for k, s in enumerate(slices):
            shared = [w for w in range(len(s) - 399) if any(
                j != k and anchors[j] == anchors[k] and (v := w - first[k] + first[j]) >= 0 and t[v : v + 400] == s[w : w + 400] for j, t in enumerate(slices)
            )]
            assert (low[k], high[k]) == ((shared[0], shared[-1]) if shared else (-1, -1))
