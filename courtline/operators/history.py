"""An append-only history of parsed injury reports, safe to re-run and to restart.

Layout under the history folder::

    entries/run=<id>/   parsed entries of the documents a run added
    ledger/run=<id>/    the doc_ids that run committed (written after its entries)

A run adds only documents that are complete in its input and absent from the ledger. Its
entries become visible only once its ledger folder is committed, so a run that stops midway
leaves nothing visible and is simply done again by the next run. Reading joins entries to
the ledger and keeps each (doc_id, entry_no) once.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.documents import parse_spaced
from courtline.session import exists
from courtline.sources.sinks import read_log

ENTRY_SCHEMA = (
    "doc_id bigint, entry_no bigint, game string, team string, player_name string, status string, reason string"
)
LEDGER_SCHEMA = "doc_id bigint"

_FOOTER = r"(?s)Page\s+(\d+)\s+of\s+(\d+)\s*$"


def complete_documents(pages: DataFrame, unfooted_complete: bool = True) -> DataFrame:
    """doc_ids whose pages are all present.

    A page ending in ``Page n of k`` tells the document has k pages; the document is complete
    when pages 1..k are all there. Documents without any footer count as complete when their
    pages run 1..max without a gap and ``unfooted_complete`` is set (the input has ended).
    """
    total = F.regexp_extract(F.col("text"), _FOOTER, 2).try_cast("int")
    per_doc = pages.groupBy("doc_id").agg(
        F.count_distinct("page_no").alias("n"), F.min("page_no").alias("lo"), F.max("page_no").alias("hi"),
        F.max(total).alias("k"),
    )
    footed = F.col("k").isNotNull() & (F.col("lo") == 1) & (F.col("hi") == F.col("k")) & (F.col("n") == F.col("k"))
    unfooted = F.col("k").isNull() & (F.col("lo") == 1) & (F.col("n") == F.col("hi")) & F.lit(unfooted_complete)
    return per_doc.where(footed | unfooted).select("doc_id")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Committed entries, each (doc_id, entry_no) once (the earliest committed run wins)."""
    if not exists(spark, f"{path}/ledger"):
        return spark.createDataFrame([], ENTRY_SCHEMA)
    ledger = spark.read.schema(LEDGER_SCHEMA + ", run string").parquet(f"{path}/ledger")
    entries = spark.read.schema(ENTRY_SCHEMA + ", run string").parquet(f"{path}/entries")
    first_run = ledger.groupBy("doc_id").agg(F.min("run").alias("run"))
    return entries.join(first_run, ["doc_id", "run"], "inner").select(*[c.split()[0] for c in ENTRY_SCHEMA.split(", ")])


def recorded_documents(spark: SparkSession, path: str) -> DataFrame:
    """The ``doc_id`` of every document in the history."""
    return read_log(spark, f"{path}/ledger", LEDGER_SCHEMA + ", run string").select("doc_id")


def append_new_reports(spark: SparkSession, pages: DataFrame, path: str, complete: DataFrame | None = None,
                       publish: Callable[[DataFrame], None] | None = None) -> int:
    """Add the complete, not yet recorded documents of ``pages`` to the history; return how many.

    ``complete`` lists the documents to take, by default those of ``complete_documents``. ``publish`` gets
    the new entries before they are committed. A run that stops in between publishes them again.
    """
    complete = complete_documents(pages) if complete is None else complete
    new_docs = complete.join(recorded_documents(spark, path), "doc_id", "left_anti")
    run = f"{time.time_ns():020d}"
    chosen = new_docs.checkpoint(eager=True)
    n = chosen.count()
    if n == 0:
        return 0
    entries = f"{path}/entries/run={run}"
    parse_spaced(pages.join(chosen, "doc_id", "left_semi")).write.mode("overwrite").parquet(entries)
    if publish:
        publish(spark.read.schema(ENTRY_SCHEMA).parquet(entries))
    chosen.write.mode("overwrite").parquet(f"{path}/ledger/run={run}")
    return n
