"""A table to learn outcomes from: figures known before each game, on one scale, split by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.form import FORM_COLUMNS, pregame_form

FIGURES = [f"{side}_{c}" for side in ("home", "away") for c in FORM_COLUMNS]

SCALE_SCHEMA = "figure string, mean double, deviation double"


def outcomes_with_figures(games: DataFrame, test_from: str) -> DataFrame:
    """Games with both scores: split, outcome and both sides' form before the game's day.

    Games of ``test_from`` or later are the test part. Unfinished games still count for the days of rest of later ones.
    """
    known = pregame_form(games, keep=("home_score", "away_score")).where("home_score is not null and away_score is not null")
    return known.select(
        "game_date", "home_team", "away_team",
        F.when(F.col("game_date") >= F.lit(test_from).cast("date"), "test").otherwise("train").alias("split"),
        (F.col("home_score") > F.col("away_score")).cast("bigint").alias("home_win"),
        (F.col("home_score") - F.col("away_score")).alias("margin"),
        *[F.col(c).cast("double") for c in FIGURES],
    )


def learn_scales(train: DataFrame, figures: list[str]) -> DataFrame:
    """Mean and population deviation of each figure over its known values, one row a figure.

    A figure that is never known, or always the same, has the deviation 0.
    """
    def of(c: str) -> Column:
        varies = F.min(c) < F.max(c)  # rounding may leave equal values a tiny deviation
        return F.struct(F.lit(c).alias("figure"), F.avg(c).alias("mean"), F.when(varies, F.stddev_pop(c)).otherwise(0.0).alias("deviation"))

    return train.agg(F.array(*[of(c) for c in figures]).alias("scales")).select(F.inline("scales"))


def scale(games: DataFrame, scales: DataFrame) -> DataFrame:
    """Bring figures to the scales learnt from training games; unknown and unvarying figures become 0, the average."""
    def scaled(figure: str, mean: float | None, deviation: float) -> Column:
        if not deviation:
            return F.lit(0.0)
        return F.coalesce((F.col(figure) - F.lit(mean)) / F.lit(deviation), F.lit(0.0))

    return games.withColumns({r.figure: scaled(*r) for r in scales.select("figure", "mean", "deviation").collect()})
