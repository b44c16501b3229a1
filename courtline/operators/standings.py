"""League tables from current feed games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.names import canonicalize


def standings(current: DataFrame, aliases: DataFrame, franchises: DataFrame) -> DataFrame:
    """Games, wins, losses and points difference per season and franchise, with its rank in the conference.

    ``current`` has one row per feed game. Finished games of the regular season count, unless a score is missing, outside
    0..200, or both are 0. A level game is neither won nor lost. Teams with equal shares of wins share a rank.
    """
    home, away = F.col("home_score"), F.col("away_score")
    counted = (F.col("status") == "Final") & ~F.coalesce("postseason", F.lit(False)) & F.col("season").isNotNull()
    games = current.where(counted & home.between(0, 200) & away.between(0, 200) & (home + away > 0))
    sides = F.explode(F.array(
        F.struct(F.col("home_team").alias("team"), (home - away).alias("margin")), F.struct(F.col("away_team").alias("team"), (away - home).alias("margin"))
    ))
    per_team = canonicalize(games, ["home_team", "away_team"], aliases).select("season", sides.alias("side")).groupBy("season", "side.team").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("side.margin") > 0).alias("wins"), F.count_if(F.col("side.margin") < 0).alias("losses"),
        F.sum("side.margin").alias("points_diff"),
    )
    conferences = franchises.groupBy(F.col("full_name").alias("team")).agg(F.min_by("conference", "team_id").alias("conference"))
    # A conference has few teams, so these windows are small.
    rank = F.rank().over(Window.partitionBy("season", "conference").orderBy(F.desc(F.col("wins") / F.col("games"))))
    return per_team.join(conferences, "team").select(
        "season", "team", "conference", "games", "wins", "losses", "points_diff", rank.cast("bigint").alias("conference_rank")
    )
