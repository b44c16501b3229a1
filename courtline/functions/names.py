"""Team-name canonicalisation through the alias dictionary.

The dictionary is a table ``(alias, canonical)`` of codes, full names, nicknames, cities
and former names. Two lookups exist:

* ``code`` lookup: the text must equal an alias exactly (case matters). It turns a box
  score's team code into a name; an unknown code passes through unchanged.
* ``canonical`` lookup: white space is stripped from the text and it is compared with the
  aliases ignoring case. Unknown text passes through trimmed. Because every canonical
  name is also an alias of itself, applying it twice equals applying it once.

The dictionary is joined, never collected: it is a DataFrame that is broadcast only when
Spark knows it to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.text import strip_ws


def code_lookup(aliases: DataFrame) -> DataFrame:
    """``(_alias, _name)``: exact alias to canonical; repeated entries count once."""
    lk = aliases.where(F.col("alias").isNotNull()).groupBy(F.col("alias").alias("_alias")).agg(
        F.min("canonical").alias("_name")
    )
    return lk


def canonical_lookup(aliases: DataFrame) -> DataFrame:
    """``(_alias, _name)``: lower-cased alias to canonical; repeated entries count once."""
    lk = aliases.where(F.col("alias").isNotNull()).groupBy(F.lower("alias").alias("_alias")).agg(
        F.min("canonical").alias("_name")
    )
    return lk


def _apply(df: DataFrame, cols: list[str], lookup: DataFrame, ignore_case: bool) -> DataFrame:
    out = df
    for i, c in enumerate(cols):
        text = strip_ws(F.col(c)) if ignore_case else F.col(c)
        probe = F.lower(text) if ignore_case else text
        key, name = f"_alias_{i}", f"_name_{i}"
        lk = lookup.select(F.col("_alias").alias(key), F.col("_name").alias(name))
        out = (
            out.withColumn(f"_probe_{i}", probe)
            .join(lk, F.col(f"_probe_{i}") == F.col(key), "left")
            .withColumn(c, F.coalesce(F.col(name), text))
            .drop(key, name, f"_probe_{i}")
        )
    return out.select(*df.columns)


def lookup_codes(df: DataFrame, cols: list[str], aliases: DataFrame) -> DataFrame:
    """Replace each code column by its exact-match alias name, else keep the code."""
    return _apply(df, cols, code_lookup(aliases), ignore_case=False)


def canonicalize(df: DataFrame, cols: list[str], aliases: DataFrame) -> DataFrame:
    """Replace each name column by its canonical name (trimmed, case ignored), else the trimmed text."""
    return _apply(df, cols, canonical_lookup(aliases), ignore_case=True)


def with_lookup(df: DataFrame, src: str, out: str, aliases: DataFrame, ignore_case: bool) -> DataFrame:
    """Add ``out`` as the lookup of ``src`` without touching ``src``; null where unknown."""
    lk = canonical_lookup(aliases) if ignore_case else code_lookup(aliases)
    probe = F.lower(strip_ws(F.col(src))) if ignore_case else F.col(src)
    lk = lk.select(F.col("_alias").alias("_k_" + out), F.col("_name").alias(out))
    return df.withColumn("_p_" + out, probe).join(lk, F.col("_p_" + out) == F.col("_k_" + out), "left").drop(
        "_p_" + out, "_k_" + out
    )
