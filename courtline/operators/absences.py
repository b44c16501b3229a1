"""What a side misses through players that its injury report lists as out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Status of a player who will surely not play.
ABSENT = "Out"


def _letters(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"\P{L}", ""))


def players_by_name(rosters: DataFrame) -> DataFrame:
    """``(_name, player_id)`` of every name that belongs to one player only, in lower-case letters."""
    names = rosters.groupBy(_letters(F.col("PLAYER")).alias("_name")).agg(
        F.min("PLAYER_ID").alias("player_id"), F.max("PLAYER_ID").alias("_other")
    )
    return names.where("player_id = _other").drop("_other")


def points_before(players: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``worth``: the player's mean points over games of earlier days, null without any.

    ``players`` has ``player_id`` and ``day``, ``games`` these and ``points``, one row a game. Both are lined up per
    player, so each career is read once, however many days are asked for.
    """
    lined_up = players.withColumn("_asked", F.lit(True)).unionByName(games.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
    earlier = Window.partitionBy("player_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return lined_up.withColumn("worth", F.avg("points").over(earlier)).where("_asked").drop("_asked", "points")


def missing_points(reports: DataFrame, entries: DataFrame, rosters: DataFrame, games: DataFrame) -> DataFrame:
    """Per report of a team's day: points a game of the players listed as out, and how many of these are unknown.

    ``reports`` has ``_team``, ``_day`` and ``doc_id``, ``entries`` has ``_team``, ``doc_id``, ``player_name`` as
    ``Last, First`` and ``status``. A name without a comma, on no roster or shared by several players is unknown. A player
    counts once however often listed, and adds nothing without earlier games.
    """
    side = ["_team", "_day"]
    name = F.col("player_name")
    comma = F.instr(name, ",")
    first_last = F.concat(F.substring(name, comma + 1, F.length(name)), F.substring(name, F.lit(1), comma - 1))
    out = entries.where(F.col("status") == ABSENT).join(reports.select(*side, "doc_id"), ["_team", "doc_id"])
    out = out.withColumn("_name", F.when(comma > 0, _letters(first_last))).join(players_by_name(rosters), "_name", "left")
    listed = out.groupBy(*side, "player_id").agg(F.count("*").alias("n")).withColumnRenamed("_day", "day")
    known = points_before(listed.where("player_id is not null"), games)
    both = known.unionByName(listed.where("player_id is null"), allowMissingColumns=True).withColumnRenamed("day", "_day")
    totals = both.groupBy(*side).agg(
        F.sum("worth").alias("points_out"), F.sum(F.when(F.col("player_id").isNull(), F.col("n"))).alias("unknown_out")
    )
    return reports.select(*side).join(totals, side, "left").fillna(0, subset=["points_out", "unknown_out"])
