"""Landing delivered CSV files as the typed tables that all other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.session import names_in
from courtline.sources.delivery import SOURCES, read_delivered
from courtline.sources.feed import tag_all_rows
from courtline.sources.tables import read_table, table_path


def _box_file(spark: SparkSession, folder: str, name: str, schema: StructType, line_breaks: bool) -> DataFrame:
    """One box-score file. Where it does not say so itself, rows get the file's name and a number that grows with their order."""
    rows = read_delivered(spark, f"{folder}/{name}", schema, line_breaks)
    return rows.withColumns({
        "source_file": F.coalesce("source_file", F.lit(name)), "source_line": F.coalesce("source_line", F.monotonically_increasing_id() + 1),
    })


def land_csv_sources(spark: SparkSession, delivery_dir: str, out_dir: str, line_breaks: bool = True) -> DataFrame:
    """Save every delivered CSV file as a typed table in ``out_dir``, a data folder for all jobs; return the box scores.

    All files named ``*box_scores*.csv`` make up the table ``box_scores``, with ``season_type`` added. The
    other sources are files named like their table; those absent are skipped. Without any box-score file the
    job fails before it writes, as it does if a table is there already.
    """
    names = names_in(spark, delivery_dir)
    parts = [name for name in names if "box_scores" in name and name.endswith(".csv")]
    if not parts:
        raise FileNotFoundError(f"no box-score file (*box_scores*.csv) in {delivery_dir}")
    schemas = {table: spark.createDataFrame([], columns).schema for table, columns in SOURCES.items()}
    boxes = [_box_file(spark, delivery_dir, name, schemas["box_scores"], line_breaks) for name in parts]
    tag_all_rows(reduce(DataFrame.unionByName, boxes)).write.parquet(table_path(out_dir, "box_scores"))
    for table, schema in schemas.items():
        if f"{table}.csv" in names and table != "box_scores":
            read_delivered(spark, f"{delivery_dir}/{table}.csv", schema, line_breaks).write.parquet(table_path(out_dir, table))
    return read_table(spark, out_dir, "box_scores")
