import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm import bpe, jobs, quality, toxicity
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def codec():
    return bpe.codec(bpe.read_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ODD = ["", " ", "\n\n  x", "it's 'S we'll\u00a0 go  ", "<|endoftext|>a<|endoftext|>", "tab\t\tend ", "\x1c\x85 é日本語🙂🙂", "a\r\n\r\nb",
       "x" * 5000, "ab" * 4000 + "'s", " " * 5000 + "z", "🙂é" * 2500, "<|endoftext|>" * 400, "=" * 3000 + "<|endoftext|>" + "-" * 3000,
       "\n\n" + "x" * 5000, " \n" + "x" * 5000, "a\n\n" + "x" * 3000 + "\n\n " + "y" * 3000 + " \t" + "=" * 3000, "a\n\nb" + "=" * 3000,
       "\n" * 5000 + "x" * 5000]


def test_tokens_equal_the_tokenizers_library(codec, library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("ab 1'st\n.é", k=rng.randrange(60))) for _ in range(400)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_tree_of_small_pieces_equals_the_whole_run(codec):
    rng = random.Random(6)
    for letters in ("ab", "theinga", "aé🙂", "0123456789", "-="):
        for _ in range(60):
            run = "".join(rng.choices(letters, k=rng.randrange(1, 300)))
            assert codec.encode_run(run, piece=rng.choice([3, 7, 20])) == codec.whole.encode_ordinary(run)


def test_encode_and_decode_keep_rows_and_columns(spark):
    vocabulary = bpe.read_vocabulary()
    docs = documents(spark, [*enumerate(ODD), (None, None), (1, " ")])
    got = bpe.decode_texts(bpe.encode_texts(docs, vocabulary).drop("text"), vocabulary).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted([(str(i), t) for i, t in enumerate(ODD)] + [("None", ""), ("1", " ")])
    assert {"slot", "_digest"} <= set(got[0].asDict())
    assert bpe.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_flat_trees_follow_the_nodes():
    trees = quality.Trees(np.array([[0, 1, 0]]), np.array([[1.0, 5.0, 3.0]]), np.array([[1.0, 2.0, 3.0, 4.0]]), 0.0)
    x = np.array([[0, 5], [1, 6], [2, 0], [4, 0]], float)
    assert np.allclose(trees.score(x), 1 / (1 + np.exp(-np.array([1.0, 2.0, 3.0, 4.0]))))
    assert np.allclose(quality.fit_trees(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((2, 3))), 0.5)


def test_statistics_count_by_text():
    whole = quality.statistics([b"", b"One two, two two\nTWO!", "é ".encode()])
    assert np.allclose(whole[1], quality.statistics([b"One two, two two\nTWO!"])[0])
    assert whole[1][1] == pytest.approx(np.log(6)) and whole[0].sum() == 0


def held_out_scores(spark, data_root, scale, job, label, score):
    data = os.path.join(data_root, scale)
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = job(spark, data).join(labels, "doc_id").where("held_out").select(label, score).collect()
    good, bad = ([r[1] for r in rows if r[0] == y] for y in (1, 0))
    return np.mean([[g > b for b in bad] for g in good])


def test_quality_ranks_held_out_documents(spark, data_root):
    assert held_out_scores(spark, data_root, "sf0.01", jobs.score_quality, "quality", "score") > 0.95


def test_chain_finds_held_out_toxic_documents(spark, data_root):
    assert held_out_scores(spark, data_root, "sf0.1", jobs.score_toxicity, "toxic", "p_toxic") > 0.95


def test_scores_cover_odd_rows_and_columns(spark):
    # Texts and labels made up for the test.
    docs = documents(spark, [(i, ("you fool " if i % 2 else "kind words ") * (i + 1)) for i in range(60)] + [(None, "x"), (1, None), (2, "")])
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)] + [(None, 1, 1), (5, None, 1)], "doc_id long, rude int, quality int")
    chain = toxicity.fit_toxicity(docs, labels, ["rude", "quality"])
    got = toxicity.score_toxicity(docs.withColumnRenamed("slot", "p_rude"), chain).collect()
    assert len(got) == 63
    assert all((r.p_quality > 0.5) == bool(r.doc_id % 2) for r in got if r.text and len(r.text) > 1)
    trees = quality.fit_quality(docs, labels, sample_rows=50)
    scored = quality.score_quality(docs.withColumnRenamed("slot", "score"), trees)
    assert scored.count() == 63 and scored.where("score is null or score < 0 or score > 1").count() == 0
    empty = toxicity.fit_toxicity(docs.limit(0), labels.limit(0), ["rude", "quality"])
    assert toxicity.score_toxicity(docs.limit(0), empty).count() == 0
    assert quality.score_quality(docs, quality.fit_quality(docs.limit(0), labels)).count() == 63


def test_equal_texts_share_a_fold():
    rows = [b"one", b"two", b"one", *(bytes([k]) for k in range(200))]
    folds = toxicity.folds_of(rows)
    assert folds[0] == folds[2] and min(np.bincount(folds, minlength=toxicity.FOLDS)) > 20
