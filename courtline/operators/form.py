"""What was known about both teams of a game before its day, and the figures published last before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.names import canonicalize
from courtline.operators.joins import last_per_key

FORM_COLUMNS = ["games", "win_pct", "avg_margin", "recent_margin", "rest_days"]


def season_start_year(date: Column) -> Column:
    """The year in which the date's season began; seasons run from July to June."""
    return F.year(date) - F.when(F.month(date) >= 7, 0).otherwise(1)


def pregame_form(games: DataFrame, recent_days: int = 30, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both sides' record, margins and rest of the running season as they stood before each game's day.

    ``games`` has one row per (game_date, home_team, away_team). Record and margins count games with both
    scores, rest counts from any game. A team's first game has 0 games and nulls; a null team has nulls only.
    The columns in ``keep`` stay as they are.

    Every game is turned into one row per side, so a single window per team and season, a few hundred rows at
    most, sees all of the team's games. Its frames end on the day before, so no result leaks into its own day.
    """
    def side(name: str, own: str, other: str) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(f"{name}_team").alias("team"),
                        (F.col(f"{own}_score") - F.col(f"{other}_score")).alias("margin"))

    keys = ["game_date", "home_team", "away_team", *keep]
    sides = games.select(*keys, F.explode(F.array(side("home", "home", "away"), side("away", "away", "home"))).alias("s"))
    sides = sides.select(*keys, "s.*", F.unix_date("game_date").alias("day"))
    team = Window.partitionBy("team", season_start_year(F.col("game_date"))).orderBy("day")
    before, recent = team.rangeBetween(Window.unboundedPreceding, -1), team.rangeBetween(-recent_days, -1)
    figures = {
        "games": F.count("margin").over(before),
        "win_pct": F.avg((F.col("margin") > 0).cast("int")).over(before),
        "avg_margin": F.avg("margin").over(before),
        "recent_margin": F.avg("margin").over(recent),
        "rest_days": (F.col("day") - F.max("day").over(before)).cast("bigint"),
    }
    known = sides.select(*keys, "side", *[F.when(F.col("team").isNotNull(), c).alias(n) for n, c in figures.items()])
    return known.groupBy(*keys).agg(*[
        F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for s in ("home", "away") for c in FORM_COLUMNS
    ])


def attach_latest_before(games: DataFrame, snapshots: DataFrame, aliases: DataFrame, columns: list[str]) -> DataFrame:
    """For both sides, the team's figures published last before the day of the game.

    ``snapshots`` has ``team``, ``snapshot_at``, ``page_id``, ``row_no`` and ``columns``. Each day's last figures
    of a team hold from the next day until newer ones do, so a game meets one row of a side at most and
    is never multiplied. Equal times go to the greatest page, then to its first row.
    """
    named = canonicalize(snapshots, ["team"], aliases).where(F.col("team").isNotNull() & F.col("snapshot_at").isNotNull())
    named = named.withColumn("since", F.date_add(F.to_date("snapshot_at"), 1))
    last = last_per_key(named, ["team", "since"], [F.col("snapshot_at"), F.col("page_id"), -F.col("row_no")])
    spans = last.withColumn("until", F.lead("since").over(Window.partitionBy("team").orderBy("since")))
    out = games
    for s in ("home", "away"):
        one = spans.select(
            F.col("team").alias("_team"), F.col("since").alias("_since"), F.col("until").alias("_until"),
            F.col("snapshot_at").alias(f"{s}_snapshot_at"), *[F.col(c).alias(f"{s}_team_{c}") for c in columns],
        )
        holds = (F.col("game_date") >= F.col("_since")) & (F.col("_until").isNull() | (F.col("game_date") < F.col("_until")))
        out = out.join(one, (F.col(f"{s}_team") == F.col("_team")) & holds, "left").drop("_team", "_since", "_until")
    return out
