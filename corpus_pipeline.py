"""From raw documents to token ids: the corpus operations in the order of a training-data pipeline.

Each stage is a function of ``(spark, docs, data_dir)`` and works on what the one before it kept.
``run`` writes every stage's result as Parquet in the cluster's shared folder and reads it back, so
a lost executor never costs more than the running stage. All stages keep the columns of the
documents; the last adds ``token_ids``. What happens to null, empty and repeated rows is told by
each operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import bpe, jobs
from courtline.llm.common import write_shared
from courtline.llm.decontamination import drop_contaminated
from courtline.llm.exact_dedup import drop_exact_duplicates
from courtline.llm.near_dedup import drop_near_duplicates
from courtline.llm.quality import score_quality
from courtline.sources.tables import read_table

#: Documents with a lower score are rejected. Half keeps clean documents even where the trees are unsure.
MIN_QUALITY = 0.5


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score every text with trees fitted on the labels in ``data_dir``; low scores go."""
    score = max(docs.columns, key=len) + "_score"  # a name that no column has
    scored = score_quality(docs, jobs.fit_quality(spark, data_dir), score=score)
    return scored.where(scored[score] >= MIN_QUALITY).select(docs.columns)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also a slightly edited one, go."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("quality", reject_low_quality),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("benchmark copies", remove_benchmark_copies),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
