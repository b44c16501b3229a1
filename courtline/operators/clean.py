"""Validating and de-duplicating games.

A game is rejected by the first rule it breaks, in this order:

``missing_score``  either score is null;
``bad_date``       the parsed date is null;
``out_of_range``   a score lies outside ``lo..hi`` (0..200 by default, inclusive);
``zero_zero``      both scores are 0 (0-95 passes);
``duplicate``      an earlier game has the same (date, home, away) key.

Filters run before de-duplication, so the first *valid* game of a key wins. Swapped sides
are another key; null names compare equal. Applying the rules twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.joins import first_per_key

RULES = ["missing_score", "bad_date", "out_of_range", "zero_zero", "duplicate"]
DEDUPE_KEYS = ["game_date", "home_team", "away_team"]


def first_failing_rule(home: Column, away: Column, date: Column, lo: int = 0, hi: int = 200) -> Column:
    """Name of the first row-level rule the game breaks, or null (duplicates are separate)."""
    return (
        F.when(home.isNull() | away.isNull(), F.lit("missing_score"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(~(home.between(lo, hi) & away.between(lo, hi)), F.lit("out_of_range"))
        .when((home == 0) & (away == 0), F.lit("zero_zero"))
    )


def _rule(df: DataFrame, lo: int, hi: int) -> Column:
    return first_failing_rule(F.col("home_score"), F.col("away_score"), F.col("game_date"), lo, hi)


def clean_games(games: DataFrame, order: list[Column], keys: list[str] = DEDUPE_KEYS,
                lo: int = 0, hi: int = 200) -> DataFrame:
    """Accepted games: row rules as filters, then the first game per key in ``order``."""
    valid = games.where(_rule(games, lo, hi).isNull())
    return first_per_key(valid, keys, order)


def quarantine(games: DataFrame, order: list[Column], keys: list[str] = DEDUPE_KEYS, lo: int = 0, hi: int = 200) -> DataFrame:
    """Every game with ``reason``: the first rule it breaks, or null when accepted.

    ``order`` must tell the games of a key apart. A game that passes the row rules is a duplicate unless it
    comes first among those of its key.
    """
    flagged = games.withColumn("reason", _rule(games, lo, hi)).withColumn("_order", F.struct(*order))
    first = F.min(F.when(F.col("reason").isNull(), F.col("_order"))).over(Window.partitionBy(*keys))
    late = F.when(F.col("_order") != F.col("_first"), F.lit("duplicate"))
    return flagged.withColumn("_first", first).withColumn("reason", F.coalesce("reason", late)).drop("_order", "_first")


def rule_counts(games: DataFrame, source: str, keys: list[str] = DEDUPE_KEYS,
                lo: int = 0, hi: int = 200) -> DataFrame:
    """One row: rows before, rows removed by each rule in order, rows after.

    Duplicates are counted as valid rows minus distinct valid keys, so no join is needed.
    """
    flagged = games.withColumn("_r", _rule(games, lo, hi))
    # Aggregates without a key, so a source without rows is counted too.
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows_before"),
        *[F.count_if(F.col("_r") == r).alias(r) for r in RULES[:-1]],
        F.count_if(F.col("_r").isNull()).alias("_valid"),
    )
    kept = (
        flagged.where(F.col("_r").isNull())
        .groupBy(*keys)
        .agg(F.lit(1).alias("_one"))
        .agg(F.count(F.lit(1)).alias("rows_after"))
    )
    return (
        counts.withColumn("_src", F.lit(source)).join(kept.withColumn("_src", F.lit(source)), "_src")
        .select(
            F.col("_src").alias("source"),
            "rows_before",
            *RULES[:-1],
            (F.col("_valid") - F.col("rows_after")).alias("duplicate"),
            "rows_after",
        )
    )
