"""Forecasts of games that were not yet played, and how good they would have been in the past."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import feed, forecast
from courtline.plans.games import dedupe_cross_source_games
from courtline.session import new_output_dir, shared_dir
from courtline.sources.tables import read_table


def learning_games(played: DataFrame, upcoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Played games with outcome and features, and the features of all games, upcoming ones included.

    The features are checkpointed, as fitting reads them several times.
    """
    games = played.select(*forecast.GAME, "home_score", "away_score").unionByName(
        upcoming.select(*forecast.GAME), allowMissingColumns=True
    ).groupBy(*forecast.GAME).agg(F.max("home_score").alias("home_score"), F.max("away_score").alias("away_score"))
    shared_dir(played.sparkSession)
    known = forecast.with_features(games).join(
        games.withColumnsRenamed({c: f"_{c}" for c in forecast.GAME}),
        F.expr(" and ".join(f"{c} <=> _{c}" for c in forecast.GAME)),
    ).select(
        *forecast.GAME, "features", (F.col("home_score") > F.col("away_score")).cast("double").alias("home_win"),
        (F.col("home_score") - F.col("away_score")).cast("double").alias("margin"),
    ).checkpoint()
    return known.where("margin is not null"), known.select(*forecast.GAME, "features")


def predict_upcoming_games(spark: SparkSession, data_dir: str, out_dir: str | None = None, judged_from: str = "2023-07-01") -> DataFrame:
    """The home side's chance to win and the expected margin of every feed game that has not started.

    ``out_dir/held_out_errors`` tells how well the same method did in the year from ``judged_from``, having learned
    from earlier games only. Games without a date or with unknown teams get about the average outcome.
    """
    current = feed.latest_versions(read_table(spark, data_dir, "extra_games"))
    upcoming = feed.prepare_feed_games(current.where("period = 0"), read_table(spark, data_dir, "team_aliases"))
    past, features = learning_games(dedupe_cross_source_games(spark, data_dir), upcoming)
    out_dir = out_dir or new_output_dir(spark, "forecasts")
    forecast.held_out_errors(past, judged_from).write.mode("overwrite").parquet(f"{out_dir}/held_out_errors")
    described = upcoming.select("id", *forecast.GAME).join(
        features.withColumnsRenamed({c: f"_{c}" for c in forecast.GAME}),
        F.expr(" and ".join(f"{c} <=> _{c}" for c in forecast.GAME)), "left",
    ).withColumn("features", F.coalesce("features", array_to_vector(F.array(*[F.lit(0.0)] * forecast.N_FEATURES))))
    return forecast.fit(past).predict(described).select("id", *forecast.GAME, "home_win_probability", "predicted_margin")


def backtest_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every played game as the predictor would have told it, having learned from earlier seasons only.

    Games of the first season have nothing to learn from and are left out. ``out_dir/season_errors`` compares each
    season's errors with those of always guessing the average of earlier seasons.
    """
    played = dedupe_cross_source_games(spark, data_dir)
    past, _ = learning_games(played, played.limit(0))
    out_dir = out_dir or new_output_dir(spark, "backtest")
    judged = forecast.backtest(past)
    judged.select("season", *forecast.GAME, F.col("margin").cast("bigint").alias("home_margin"), "home_win", "home_win_probability",
                  "predicted_margin").write.mode("overwrite").parquet(f"{out_dir}/predictions")
    written = spark.read.parquet(f"{out_dir}/predictions")
    forecast.season_errors(past, written.withColumn("margin", F.col("home_margin"))).write.mode("overwrite").parquet(f"{out_dir}/season_errors")
    return written.drop("home_win")
