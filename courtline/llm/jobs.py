"""Each corpus operation applied to the whole tables of a data folder.

Every job is a function of ``(spark, data_dir)``. ``data_dir`` holds one Parquet file or folder per
table: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (
    bpe, decontamination, exact_dedup, license_scan, near_dedup, quality, sharding, suffix_dedup, toxicity, training_order, vector_codes, web_archive,
)
from courtline.llm.common import lower_ascii, write_shared
from courtline.session import new_output_dir
from courtline.sources.tables import read_table

#: Words that tell kinds of toxic language apart. The labels only mark toxic documents, so a toxic
#: document belongs to a kind if it holds one of its words.
TOXIC_KINDS = {
    "insult": ["idiot", "moron", "stupid", "clown", "loser"],
    "contempt": ["trash", "scum", "worthless", "pathetic", "disgusting"],
}

#: A document is of good quality from this score on, and toxic from that probability on.
GOOD_QUALITY = 0.7
TOXIC = 0.4


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text, and how many share it."""
    return exact_dedup.duplicate_report(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt over 24 shards of equal row counts."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=24)


def held_out(doc_id: str = "doc_id"):
    """Whether a row's labels are kept for testing: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(spark: SparkSession, data_dir: str) -> quality.Trees:
    """The quality trees, fitted on labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, fit_quality(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of two kinds of toxic language and of toxicity overall, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = (
        read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic").dropna()
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(toxicity.SAMPLE_ROWS)
    )
    words = lower_ascii(F.col("text"))
    labelled = write_shared(docs.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", *[
        (F.regexp_like(words, F.lit(rf"\b({'|'.join(listed)})\b")) & (F.col("toxic") == 1)).cast("int").alias(kind)
        for kind, listed in TOXIC_KINDS.items()
    ]).fillna(0), "toxic-kinds")
    chain = toxicity.fit_toxicity(docs, labelled, [*TOXIC_KINDS, "toxic"])
    scored = toxicity.score_toxicity(docs, chain)
    return scored.select("doc_id", held_out().alias("held_out"), *[f"p_{c}" for c in chain.categories],
                         (F.col("p_toxic") >= TOXIC).alias("flagged"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, as counts and digests."""
    vocabulary = bpe.read_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, vocabulary).select("doc_id", "token_ids")
    return bpe.decode_texts(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def write_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order; the shards go to a new shared folder."""
    folder = new_output_dir(spark, "training-order")
    return training_order.write_training_order(read_table(spark, data_dir, "documents"), bpe.read_vocabulary(), folder)


def find_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, word for word or slightly edited."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_benchmark_copies(docs, benchmark)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=2).drop("text_hash")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return suffix_dedup.cut_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC files in a new shared folder, and what reading them gives."""
    folder = new_output_dir(spark, "web-archive")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), folder)
    return web_archive.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight parts for every embedding."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
