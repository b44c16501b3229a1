import random

import numpy as np
from pyspark.sql import functions as F

from courtline.llm import near_dedup
from courtline.llm.near_dedup import drop_near_duplicates, near_duplicates, registers, shingle_sets
from tests.llm.helpers import documents


def plain_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def plain_components(rows, size):
    sets = [plain_set(t, size) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {r: min(rows[k][0] for k in range(len(rows)) if root[k] == r) for r in set(root)}
    return {(rows[k][0], len(sets[k]), smallest[root[k]]) for k in range(len(rows))}


def made_up_rows(rng, groups, most):
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(1, 90))]
        for _ in range(rng.randrange(1, most)):
            copy = [w if rng.random() > 0.04 else f"x{rng.randrange(99)}" for w in base]
            rows.append((len(rows) * 3 % 1009, " ".join(copy)))
    return rows


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = made_up_rows(rng, 40, 9) + [(2000, None), (2001, " \n"), (2002, "One"), (2003, "one "), (2004, "ONE two"), (2005, "long " * 30_000)]
    got = near_duplicates(documents(spark, rows), shingle=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == plain_components(rows, 2) and len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_clusters_of_many_tiles_are_whole(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 12)
    monkeypatch.setattr(near_dedup, "PIVOTS", 2)
    rows = made_up_rows(random.Random(9), 3, 120)
    got = near_duplicates(documents(spark, rows), shingle=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == plain_components(rows, 2)


def test_pairs_inside_a_large_template_family_are_linked(spark, monkeypatch):
    # A very large family fills buckets in which near copies meet only each other's strangers; here one bucket holds all.
    profiles = near_dedup._profiles
    monkeypatch.setattr(near_dedup, "_profiles", lambda *a: profiles(*a).withColumn("buckets", F.array(F.lit(1).cast("long"))))
    monkeypatch.setattr(near_dedup, "BUCKET_TILE", 100, raising=False)
    template, rows = [f"t{k}" for k in range(100)], []
    for n in range(400):
        common = [f"c{n // 2}-{k}" for k in range(34 if n < 40 else 0)]  # the first 20 pairs share 134 of 166 words
        rows.append((n, " ".join(template + common + [f"o{n}-{k}" for k in range(50 - len(common))])))
    got = near_duplicates(documents(spark, rows), shingle=1).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(n, n // 2 * 2 if n < 40 else n) for n in range(400)}


def test_one_document_of_each_component_stays(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(5, text), (6, text + " more"), (7, "other words"), (None, text), (8, None), (9, None)]
    docs = documents(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [5, 7, 8, 9]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_registers_of_a_union_are_maxima_and_estimates_are_close():
    words = [f"w{k}".encode() for k in range(1200)]
    texts = [b" ".join(words[:1000]), b" ".join(words[100:1100]), b" ".join(words[:1100])]
    hashes, sizes = shingle_sets(texts, 1)
    a, b, union = registers(hashes, sizes)
    assert (np.maximum(a, b) == union).all()
    assert abs(near_dedup.estimate(a[None], b[None], sizes[:1], sizes[1:2])[0] - 900 / 1100) < 0.12


def test_work_grows_with_a_template_family_and_not_with_its_square():
    # Registers of made-up texts that share a template; each tenth has a near copy.
    rng, compared, found = random.Random(3), [], []
    for n in (300, 1200):
        texts = []
        for k in range(n):
            own = [f"o{k}-{i}" for i in range(50)]
            if k % 10 == 1:
                own[:34] = last[:34]
            last = own
            texts.append(" ".join([f"t{i}" for i in range(100)] + rng.sample(own, 50)).encode())
        rows = registers(*shingle_sets(texts, 1))
        keys = near_dedup.own_keys(rows, np.repeat(rows[5:6], n, 0))
        groups = [(keys[:, None, k] == keys[None, :, k]) for k in range(keys.shape[1])]
        compared.append(sum(int(g.sum()) - n for g in groups) / n)
        pairs = [any(g[k, k - 1] for g in groups) for k in range(1, n, 10)]
        found.append(sum(pairs) / len(pairs))
    assert min(found) >= 0.97
    assert compared[1] < 0.05 * 1200
