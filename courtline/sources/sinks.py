"""Output sinks: keyed change logs, replaced tables and CSV exports.

A change log is a folder to which every run or micro-batch adds the rows that it changed. Readers take
the newest row of each key by the rows' own order, so rows that arrive late, twice or in a repeated
batch change nothing, and no write costs more than its changes.

From time to time the writer sums up a log: the newest rows go to ``base=<n>``, and later changes to ``after=<n>``.
Readers take the last finished base and the changes since, so what they read grows with the keys, not with
history. Nothing they may be reading is touched. Folders with smaller numbers than the last base are
no longer read, and can be deleted once no older reader runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtline.operators.joins import last_per_key
from courtline.session import delete_folder, exists, folder_size, names_in

#: A log is summed up when its changes since then are in more files than this, and larger than its base.
MANY_FILES = 24


def _numbers(spark: SparkSession, path: str, prefix: str, finished: bool = False) -> list[int]:
    """Numbers of the ``<prefix><n>`` folders under ``path``, if wanted only of those whose write finished."""
    names = [n for n in names_in(spark, path) if n.startswith(prefix)]
    return sorted(int(n.removeprefix(prefix)) for n in names if not finished or exists(spark, f"{path}/{n}/_SUCCESS"))


def add_changes(rows: DataFrame, path: str, keys: list[str], order: list[Column]) -> None:
    """Add the newest row of each key to the change log at ``path``; greatest ``order`` wins. A log has one writer."""
    spark = rows.sparkSession
    base = max(_numbers(spark, path, "base=", finished=True), default=0)
    last = max([base, *_numbers(spark, path, "after=")])
    last_per_key(rows, keys, order).write.mode("append").parquet(f"{path}/after={last}")
    files, size = map(sum, zip(*(folder_size(spark, f"{path}/after={n}") for n in range(base, last + 1)), strict=True))
    if files > MANY_FILES and size > folder_size(spark, f"{path}/base={base}")[1]:
        read_current(spark, path, rows.schema, keys, order).write.mode("overwrite").parquet(f"{path}/base={last + 1}")


def read_changes(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows that tell the newest state of every key in a change log, and some older ones; no rows if nothing was written."""
    bases = _numbers(spark, path, "base=", finished=True)[-1:]
    later = [n for n in _numbers(spark, path, "after=") if n >= max(bases, default=0)]
    folders = [f"{path}/base={n}" for n in bases] + [f"{path}/after={n}" for n in later]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, path: str, schema: StructType | str, keys: list[str], order: list[Column]) -> DataFrame:
    """The newest row of each key in the change log at ``path``."""
    return last_per_key(read_changes(spark, path, schema), keys, order)


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Everything appended to a plain folder so far; no rows if nothing was."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def last_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the last finished version of a replaced table, if wanted of those before a number."""
    return max((n for n in _numbers(spark, path, "v=", finished=True) if before is None or n < before), default=None)


def read_version(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """The last finished version of a table that ``write_version`` replaces; no rows if there is none."""
    last = last_version(spark, path, before)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{path}/v={last}")


def write_version(df: DataFrame, path: str, number: int | None = None, made: list[int] | None = None) -> None:
    """Replace a small table by writing its next version, or that of ``number``; one that stops midway is never read.

    ``made`` is a list that a run keeps of the versions it wrote: all but its last two are deleted, which leaves one
    for a batch that has to be repeated and for readers that have just begun.
    """
    spark = df.sparkSession
    if number is None:
        number = max(_numbers(spark, path, "v=", finished=True), default=-1) + 1
    df.write.mode("overwrite").parquet(f"{path}/v={number}")
    if made is not None:
        made.append(number)
        while len(made) > 2:
            delete_folder(spark, f"{path}/v={made.pop(0)}")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, values written exactly (no trimming, quotes escaped)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
