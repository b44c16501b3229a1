import os

import corpus_pipeline


def test_stages_shrink_the_corpus_and_keep_its_columns(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    out = corpus_pipeline.run(spark, data)
    assert out.columns == [*docs.columns, "token_ids"]
    rows = out.collect()
    assert 0 < len(rows) < docs.count() and len({r.text.lower() for r in rows}) == len(rows)
    assert all(r.token_ids for r in rows if r.text)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    assert sum(labels.get(r.doc_id) == 0 for r in rows) <= 3


def test_stages_take_odd_and_empty_tables(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2), (None, "a b", None)], "doc_id long, text string, _quality int")
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, data)
            assert set(docs.columns) <= set(out.columns)
            kept = {(r.doc_id, r.text, r._quality) for r in out.collect()}
            assert kept <= {tuple(r) for r in odd.collect()}  # also a column named like a score keeps its values
            assert name == "quality" or bool(kept) == (docs is odd)


def test_good_texts_pass_the_quality_stage_with_all_columns(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    good = spark.read.parquet(f"{data}/labels.parquet").where("quality = 1").select("doc_id")
    docs = spark.read.parquet(f"{data}/documents.parquet").join(good, "doc_id").selectExpr("*", "doc_id * 2 as _quality", "1 as score")
    kept = corpus_pipeline.reject_low_quality(spark, docs, data).collect()
    assert len(kept) >= 0.9 * docs.count() and all(r._quality == 2 * r.doc_id and r.score == 1 for r in kept)
