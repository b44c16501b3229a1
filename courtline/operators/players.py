"""Player figures per season, and the teams that players appeared for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.sources.feed import tag_all_rows

#: Result name, column of shots made, column of shots attempted.
SHOTS = [
    ("fg_pct", "fieldGoalsMade", "fieldGoalsAttempted"),
    ("fg3_pct", "threePointersMade", "threePointersAttempted"),
    ("ft_pct", "freeThrowsMade", "freeThrowsAttempted"),
]


def minutes_played(text: Column) -> Column:
    """``34:12`` as 34.2 minutes; null for any other text."""
    parts = F.split(text, ":")
    return F.when(text.rlike(r"^[0-9]+:[0-9]{2}\z"), F.get(parts, 0).try_cast("double") + F.get(parts, 1).try_cast("double") / 60)


def season_stats(box: DataFrame) -> DataFrame:
    """Per season, season type and player: games, averages a game and shooting percentages.

    A line delivered twice counts once. Rows without minutes were not played and are left out, like rows
    without a game or season. Null figures count as 0 in averages; shots count where both numbers are known.
    """
    totals = {"minutes": "minutes", "points": "points", "rebounds": "reboundsTotal", "assists": "assists"}
    needed = ["source_file", "source_line", "season_year", "gameId", "personId", "personName", *totals.values(),
              *[c for _, made, tried in SHOTS for c in (made, tried)]]
    rows = tag_all_rows(box.select(*needed).distinct()).withColumn("minutes", minutes_played(F.col("minutes")))
    rows = rows.where(F.col("gameId").isNotNull() & F.col("season_year").isNotNull() & F.col("minutes").isNotNull())
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_{name}") for name, c in totals.items()]
    for _, made, tried in SHOTS:
        known = F.col(made).isNotNull() & F.col(tried).isNotNull()
        sums += [F.sum(F.when(known, F.col(c))).alias(f"_{c}") for c in (made, tried)]
    player = ["season_year", "season_type", "personId"]
    # One row per game first: distinct games can then be counted over far fewer rows.
    a_game = rows.groupBy(*player, "gameId", "personName").agg(*sums)
    added = [c for c in a_game.columns if c.startswith("_")]
    a_season = a_game.groupBy(*player).agg(
        F.min("personName").alias("personName"), F.count_distinct("gameId").alias("games"), *[F.sum(c).alias(c) for c in added]
    )
    return a_season.select(
        *player[:3], "personName", "games",
        *[(F.col(f"_{name}") / F.col("games")).alias(f"{name}_per_game") for name in totals],
        *[F.try_divide(F.col(f"_{made}"), F.col(f"_{tried}")).alias(name) for name, made, tried in SHOTS],
    )


def team_stints(appearances: DataFrame) -> DataFrame:
    """For which team each player played, and from when to when.

    ``appearances`` has ``player_id``, ``day`` and ``team``, in any order and repeated at will; rows without day or
    team are left out. A stint lasts until the player appears for another team, over any pause. With two teams on
    one day, the first by name comes first.
    """
    days = appearances.where(F.col("day").isNotNull() & F.col("team").isNotNull()).select("player_id", "day", "team").distinct()
    career = Window.partitionBy("player_id").orderBy("day", "team")
    moved = F.coalesce(F.col("team") != F.lag("team").over(career), F.lit(True)).cast("bigint")
    numbered = days.withColumn("_moved", moved).withColumn("stint_no", F.sum("_moved").over(career))
    return numbered.groupBy("player_id", "stint_no", "team").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days")
    )
