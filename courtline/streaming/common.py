"""Starting a file stream over a landed table and running it to the end of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(data_dir: str, table: str) -> str:
    """A glob naming the table's file(s); a file stream needs a folder or a glob, not a file."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def run_batches(spark: SparkSession, source: str, schema: StructType, handle: Callable[[DataFrame, int], None], checkpoint: str,
                max_files_per_trigger: int | None = None, columns: list[str | Column] | None = None) -> None:
    """Stream Parquet files at ``source`` through ``handle`` until the input available now is done.

    ``handle`` gets each batch and its number, maybe again after a stop, so it must bear repetition.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source).select(*columns or ["*"]).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
