"""Small helpers that the corpus operations share: text rules, row keys, shared tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import new_output_dir

#: A group's rows are dealt over this many salts, so one hot group never lands in one task.
SALTS = 1024


def text_or_empty(text: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key(doc_id: str, text: str) -> Column:
    """A join key that names one document also where ids are null or repeated.

    Rows that share both id and text share the key; they are the same document.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text_or_empty(text)).alias("hash"))


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks it was running.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salt(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int")


def join_group_totals(rows: DataFrame, key: str, spread: str, totals: dict[str, tuple[Column, str]]) -> DataFrame:
    """Give every row the totals of its ``key`` group, however large one group is.

    ``totals`` maps a column name to an aggregate over rows and the name of the aggregate
    function that combines partial results. Rows are first reduced per (key, salt), with the
    salt taken from the ``spread`` column; a group's totals then travel back only to the salts
    that it occupies, so no task ever receives more than a share of a hot group.
    """
    salted = rows.withColumn("_salt", salt(spread))
    parts = salted.groupBy(key, "_salt").agg(*[first.alias(name) for name, (first, _) in totals.items()])
    whole = parts.groupBy(key).agg(
        F.collect_list("_salt").alias("_salts"),
        *[getattr(F, again)(name).alias(name) for name, (_, again) in totals.items()],
    )
    back = whole.select(key, F.explode("_salts").alias("_salt"), *totals)
    return salted.join(back, [key, "_salt"]).drop("_salt")
