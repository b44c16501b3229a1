"""Profiling operators: nulls, empty columns, coverage, summaries and frequencies.

Each profile is one aggregation pass over its input (all columns at once), followed by
reshaping the single result row into one row per column with ``explode``: the table is
never scanned once per column, and nothing but the final figures reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _is_missing(df: DataFrame, c: str):
    v = F.col(f"`{c}`")
    t = dict(df.dtypes)[c]
    return v.isNull() | F.isnan(v) if t in ("double", "float") else v.isNull()


def _melt(one_row: DataFrame, names: list[str], value_type: str = "bigint") -> DataFrame:
    """Turn a one-row frame with a column per name into ``(column_name, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast(value_type).alias("value"))
                      for n in names])
    return one_row.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage per column (NaN counts as null); only columns with nulls."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__total"), *[F.count_if(_is_missing(df, c)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in cols])
    out = agg.select("__total", F.explode(pairs).alias("p")).select(
        "p.column_name", "p.null_count", (F.lit(100.0) * F.col("p.null_count") / F.col("__total")).alias("null_pct")
    )
    return out.where(F.col("null_count") > 0)


def empty_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Columns with no non-null (and non-NaN) value; an empty table lists every column."""
    cols = df.columns
    agg = df.agg(*[F.count_if(~_is_missing(df, c)).alias(c) for c in cols])
    return _melt(agg, cols).where(F.col("value") == 0).select(F.lit(table_name).alias("table_name"), "column_name")


def join_coverage(master: DataFrame, prefixes: list[str]) -> DataFrame:
    """Per family prefix: rows whose first carried column is non-null, of all rows."""
    firsts, counts = {}, {}
    for p in prefixes:
        fam = [c for c in master.columns if c.startswith(p) and c not in ("home_team_code", "away_team_code")]
        firsts[p] = fam[0] if fam else None
        counts[p] = len(fam)
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, p in enumerate(prefixes):
        aggs.append((F.count(F.col(f"`{firsts[p]}`")) if firsts[p] else F.lit(0).cast("bigint")).alias(f"m{i}"))
    row = master.agg(*aggs)
    fams = F.array(*[
        F.struct(F.lit(p).alias("family"), F.col(f"m{i}").alias("matched"), F.lit(counts[p]).cast("bigint").alias("n_columns"))
        for i, p in enumerate(prefixes)
    ])
    out = row.select("__total", F.explode(fams).alias("f")).select(
        "f.family", "f.matched", F.col("__total").alias("total"), "f.n_columns"
    )
    pct = F.when(F.col("total") > 0, F.round(F.lit(100.0) * F.col("matched") / F.col("total"), 1))
    return out.select("family", "matched", "total", pct.alias("pct"), "n_columns")


def dataset_summary(df: DataFrame, outputs: dict[str, Column], date_col: str = "game_date") -> DataFrame:
    """Rows, columns and date range of several outputs, each the rows of ``df`` that meet its condition."""
    day = F.col(date_col)
    rows = [
        F.struct(
            F.lit(name).alias("output"), F.count_if(wanted).alias("n_rows"), F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
            F.min(F.when(wanted, day)).alias("first_date"), F.max(F.when(wanted, day)).alias("last_date"),
        )
        for name, wanted in outputs.items()
    ]
    return df.agg(F.array(*rows).alias("outputs")).select(F.inline("outputs"))


def top_values(df: DataFrame, group_cols: list[str], value_col: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null values per group; ties go to the smaller value.

    Counting is a partial aggregation; the top-k is a ranking window over the per-value
    counts with a rank limit, which Spark pushes below the shuffle (``WindowGroupLimit``).
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group_cols).orderBy(F.desc("n"), F.asc(value_col))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
