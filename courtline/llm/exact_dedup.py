"""Exact de-duplication with two passes over Bloom filters.

Pass one hashes every text into a few slots of a fixed-size filter and keeps the slots that were
hit at least twice. Pass two tests each row against that second filter: a text whose slots were
not all hit twice is certainly unique and passes straight through. Only the others are shuffled
and grouped by their full SHA-256 digest, which decides exactly. A false positive of the filter
costs a little shuffling and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import join_group_totals, lower_ascii, text_or_empty, write_shared

#: Slots per hash function. The filter is at most 2 * 2**25 bits, packed in 2**20 words of 64.
SLOTS = 1 << 25


def digest(text: str) -> Column:
    """SHA-256 of the text with A-Z lower-cased, as lower-case hex; null counts as empty."""
    return F.sha2(lower_ascii(text_or_empty(text)).cast("binary"), 256)


def _slots(digest_col: str) -> list[Column]:
    """One slot from each of two independent hashes, each in its own half of the filter."""
    return [
        F.pmod(F.xxhash64(F.lit(k), F.col(digest_col)), F.lit(SLOTS)) + F.lit(k * SLOTS) for k in (0, 1)
    ]


def mark_possible_repeats(rows: DataFrame, digest_col: str) -> DataFrame:
    """Add boolean ``_maybe``: false only where no other row can have the same digest.

    The second filter is broadcast. Its size is bounded by ``SLOTS`` whatever the input: at most
    2**20 rows of a word number and 64 bits.
    """
    seen_again = (
        rows.select(F.explode(F.array(*_slots(digest_col))).alias("slot"))
        .groupBy("slot").count().where("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    )
    marked = rows.withColumns({f"_slot{k}": slot for k, slot in enumerate(_slots(digest_col))})
    for k in (0, 1):
        half = seen_again.select(F.col("word").alias(f"_word{k}"), F.col("bits").alias(f"_bits{k}"))
        marked = marked.join(F.broadcast(half), F.shiftright(f"_slot{k}", 6) == F.col(f"_word{k}"), "left")
    hit = [F.coalesce(F.expr(f"getbit(_bits{k}, cast(_slot{k} & 63 as int))"), F.lit(0)) == 1 for k in (0, 1)]
    return marked.withColumn("_maybe", hit[0] & hit[1]).drop(
        *[f"_{part}{k}" for part in ("slot", "word", "bits") for k in (0, 1)]
    )


def duplicate_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the row that stays for its text, the group's size, and the digest.

    Of equal texts (A-Z lower-cased, null read as empty) the row with the largest id stays; a
    null id is smaller than any other. Rows repeated with the same id are copies like any
    other, and exactly one of them stays. An empty table gives an empty result.
    """
    digests = write_shared(
        docs.select(
            F.col(doc_id).alias("doc_id"), digest(text).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    marked = mark_possible_repeats(digests, "text_sha256")
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    unique = marked.where(~F.col("_maybe")).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    grouped = join_group_totals(
        marked.where("_maybe"), "text_sha256", "row",
        {"stays": (F.max(F.struct("doc_id", "row")), "max"), "group_size": (F.count("*"), "sum")},
    ).withColumns({"keep_id": F.col("stays.doc_id"), "kept": F.col("stays.row") == F.col("row")})
    return unique.select(columns).unionByName(grouped.select(columns))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row left of each text, all columns kept.

    The same row stays as in :func:`duplicate_report`. Copies are reduced to one per text on
    the mappers, before anything is shuffled. All columns must be of orderable types.
    """
    rest = [F.col(c) for c in docs.columns if c != doc_id]
    rows = docs.select(digest(text).alias("_digest"), F.struct(F.col(doc_id), *rest).alias("_doc"))
    marked = mark_possible_repeats(rows, "_digest")
    kept = marked.where(~F.col("_maybe")).select("_doc").unionByName(
        marked.where("_maybe").groupBy("_digest").agg(F.max("_doc").alias("_doc")).select("_doc")
    )
    return kept.select("_doc.*").select(docs.columns)
