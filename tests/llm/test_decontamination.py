import random

import numpy as np

from courtline.llm.decontamination import Items, drop_contaminated, edit_distances, find_benchmark_copies
from tests.llm.helpers import documents


def plain_distances(a, b):
    """Edits from ``a`` to every beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row


def test_edit_distance_equals_the_plain_table():
    rng = np.random.default_rng(1)
    items, windows = rng.integers(0, 4, (50, 9)).astype(np.uint64), rng.integers(0, 4, (50, 12)).astype(np.uint64)
    edits, length = edit_distances(items, windows, 9)
    for a, b, found, n in zip(items, windows, edits, length, strict=True):
        row = plain_distances(list(a), list(b))
        assert found == min(row) == row[n]


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        change = rng.choice("idr")
        words[k : k + (change != "i")] = [] if change == "d" else [f"new{rng.randrange(999)}"]
    return words


def test_edited_copies_are_found_and_others_are_not(spark):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(60)]
    items = [[rng.choice(vocabulary) for _ in range(rng.randrange(12, 60))] for _ in range(40)]
    rows, expected = [], set()
    for n in range(400):
        item = rng.randrange(40)
        filler = [rng.choice(vocabulary) for _ in range(rng.randrange(120))]
        copy = edited(items[item], rng.randrange(int(len(items[item]) * 0.15) + 1), rng) if n % 2 else []
        at = rng.randrange(len(filler) + 1)
        rows.append((n, " ".join(filler[:at] + copy + filler[at:]).title()))
        expected |= {(n, item)} if n % 2 else set()
    rows += [(None, " ".join(items[0])), (900, None), (901, ""), (902, "w1")]
    benchmark = spark.createDataFrame([*((i, ", ".join(t)) for i, t in enumerate(items)), (77, None), (78, ""), (0, ", ".join(items[0]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_copies(documents(spark, rows), benchmark).collect()}
    assert (None, 0) in found
    found.discard((None, 0))
    assert found <= expected
    assert len(found) >= 0.97 * len(expected)
    clean = {r.doc_id for r in drop_contaminated(documents(spark, rows), benchmark).collect()}
    assert clean == {i for i, _ in rows} - {i for i, _ in found} - {None}
    assert find_benchmark_copies(documents(spark, rows).limit(0), benchmark).count() == 0
    assert find_benchmark_copies(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_items_without_words_match_nothing():
    assert len(Items([1, 2], [b"", b"..."]).search([b"some text", b""])) == 0
    assert len(Items([], []).search([b"some text"])) == 0


def test_copies_with_all_edits_allowed_are_found():
    rng = random.Random(7)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    for size in (6, 15, 30, 60, 120, 300):
        items = [words(size) for _ in range(120)]
        search = Items(list(range(120)), [" ".join(item).encode() for item in items]).search
        texts, places = [], []
        for item in items:
            before, copy = words(rng.randrange(90)), edited(item, size // 5, rng)
            texts.append(" ".join(before + copy + words(rng.randrange(90))).encode())
            places.append((len(before), len(before) + len(copy)))
        found = {(r[0], r[1]): r[2:] for r in search(texts).tolist()}
        assert set(found) <= {(k, k) for k in range(120)} and len(found) >= 0.97 * 120
        for (k, _), (first, n, edits) in found.items():
            # Where edits meet an end of the copy, it can begin or end a little off.
            assert edits <= size // 5 and max(abs(first - places[k][0]), abs(first + n - places[k][1])) <= 2 * (size // 5)
            own = texts[k].decode().split()[first : first + n]
            assert plain_distances(items[k], own)[-1] == edits


def test_very_long_texts_are_searched_whole():
    item = " ".join(f"w{k}" for k in range(40))
    assert Items([4], [item.encode()]).search([("x " * 400_000 + item + " y" * 400_000).encode()]).tolist() == [[0, 0, 400_000, 40, 0]]
