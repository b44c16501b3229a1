import random

import numpy as np

from courtline.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.helpers import documents


def plain_runs(words):
    """Every run, by going along the text once for each period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def repetitive(rng, n):
    words = []
    while len(words) < n:
        period = [rng.choice("abé") for _ in range(rng.randrange(1, 9))]
        words += (period * 9)[: rng.randrange(1, 7 * len(period))] if rng.random() < 0.6 else rng.choices("abcdefgh", k=rng.randrange(9))
    return words[:n]


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["", " "]) + rng.choice([" ", "\n", " \t "]).join(repetitive(rng, rng.randrange(120)))) for i in range(300)]
    rows += [(i + 300, t) for i, t in rows[:20]]
    period = [f"w{k}" for k in range(700)]
    long = ["x"] * 9000 + period * 5 + ["x", "y"] * 4000
    rows += [(900, None), (901, ""), (902, " \n"), (903, "a"), (None, "b b b b b b"), (904, " ".join(long)), (905, "\x1c \x85 a a " * 6), (905, "c")]
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(documents(spark, rows)).collect()}
    expected = set()
    for i, t in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        runs = [(0, 9000, 1), (9000, 3500, 700), (12500, 8000, 2)] if i == 904 else plain_runs(words)
        text = " ".join(["x", *period, "x", "y"]) if i == 904 else plain_collapse(words, runs)
        expected.add((i, len(words), tuple(runs), text))
    assert got == expected
    assert periodic_runs(documents(spark, rows).limit(0)).count() == 0


def test_every_short_text_of_two_words():
    for n in range(15):
        texts = np.array([[k >> i & 1 for i in range(n)] for k in range(1 << n)]).reshape(1 << n, n)
        owner = np.repeat(np.arange(1 << n), n)
        runs = find_runs(texts.ravel(), owner)
        found = [[] for _ in texts]
        for start, end, q in runs.tolist():
            found[owner[start]].append((start % n, end - start, q))
        assert found == [plain_runs(list(t)) for t in texts]
