import hashlib
import math
import random

import numpy as np

from courtline.llm.vector_codes import compress_vectors, nearest_entries


def plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 8
    parts = [[v[p * size : (p + 1) * size] for _, v, _ in kept] for p in range(8)]
    books = [column[:16] for column in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(6):
        for p, column in enumerate(parts):
            members = [[] for _ in books[p]]
            for x in column:
                members[nearest(x, books[p])[1]].append(x)
            books[p] = [[sum(c) // len(own) for c in zip(*own, strict=True)] if own else old for own, old in zip(members, books[p], strict=True)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found = [[nearest(column[k], books[p]) for p, column in enumerate(parts)] for k in range(len(kept))]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {label: sum(e for e, (_, _, own) in zip(errors, kept, strict=True) if own == label) for _, _, label in kept}
    return {(i, "".join(f"{k:02x}" for _, k in f), e, by_label[label], digest) for (i, _, label), f, e in zip(kept, found, errors, strict=True)}


def test_orchard_search_finds_the_nearest_and_lowest_entry():
    rng = np.random.default_rng(1)
    for spread in (2, 50):
        book, rows = rng.integers(-spread, spread, (16, 3)), rng.integers(-spread, spread, (500, 3))
        distances = ((rows[:, None] - book[None]) ** 2).sum(-1)
        entry, distance = nearest_entries(rows, book)
        assert (entry == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_codes_equal_a_comparison_with_all_entries(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(20)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(400 + i, rows[7][1], 1) for i in range(40)]
    rows += [(-3, None, 1), (-2, [*rows[0][1][:15], None], 1), (-1, [*rows[0][1][:15], float("nan")], 1), (900, [float("-inf")] * 16, 1)]
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame(rows, schema).selectExpr("*", "1 as code", "2 as `group`").repartition(4)
    assert {tuple(r) for r in compress_vectors(table).collect()} == plain_codes(rows)
    # Lengths that do not fit, huge components, missing ids and repeated rows are told of in the docstring.
    odd = [(1, [1.0] * 8, 1), (1, [1.0] * 8, 1), (None, [3e38] * 8, None), (2, [1.0] * 16, 1), (0, [1.0] * 7, 1), (0, [], 1)]
    got = sorted(compress_vectors(spark.createDataFrame(odd, schema)).collect(), key=str)
    assert len(got) == 3 and all(r.error == 0 for r in got) and {r.vec_id for r in got} == {1, None}
    assert compress_vectors(table.limit(0)).count() == 0
