"""Season figures of every team as they stood before each day on which it plays.

A published snapshot holds the results of its whole season, so a model that learns from it knows the future. Here each
day's figures come from earlier days only. Games are first added up per team, opponent and day. What follows grows with the
number of teams and days, not with that of games or box-score rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.form import season_start_year
from courtline.operators.players import SHOTS
from courtline.session import shared_dir

_SHOT_SUMS = [c for _, made, tried in SHOTS for c in (made, tried)]
_SUMS = ["gp", "w", "l", "own", "other", "reboundsTotal", "assists", *_SHOT_SUMS]


def side_box_totals(box: DataFrame) -> DataFrame:
    """Shots, rebounds and assists per (gameId, teamTricode); shots count where made and attempted are both known."""
    sums = [F.sum(c).alias(c) for c in ("reboundsTotal", "assists")]
    for _, made, tried in SHOTS:
        known = F.col(made).isNotNull() & F.col(tried).isNotNull()
        sums += [F.sum(F.when(known, F.col(c))).alias(c) for c in (made, tried)]
    return box.where("gameId is not null and teamTricode is not null").groupBy("gameId", "teamTricode").agg(*sums)


def _meetings(games: DataFrame, box: DataFrame) -> DataFrame:
    """Totals per season, team, opponent and day."""
    def side(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"), F.col(f"{own}_team_code").alias("teamTricode"),
            F.col(f"{own}_score").alias("own"), F.col(f"{other}_score").alias("other"),
        )

    sides = games.select("gameId", "game_date", F.explode(F.array(side("home", "away"), side("away", "home"))).alias("s"))
    sides = sides.select("gameId", "game_date", season_start_year(F.col("game_date")).alias("season"), "s.*")
    counted = sides.where(F.col("team").isNotNull()).withColumns({
        "gp": F.lit(1), "w": (F.col("own") > F.col("other")).cast("int"), "l": (F.col("own") < F.col("other")).cast("int"),
    })
    return counted.join(side_box_totals(box), ["gameId", "teamTricode"], "left").groupBy(
        "season", "team", "opponent", "game_date"
    ).agg(*[F.sum(c).alias(c) for c in _SUMS])


def team_history(games: DataFrame, box: DataFrame) -> DataFrame:
    """One row per team and day on which it plays, with its season's figures from earlier days.

    ``games`` are cleaned games with scores and team codes, ``box`` the box-score rows behind them. ``sos`` is the mean
    share of wins, up to that day, of the opponents met so far. Before a team's first game, ``gp``, ``w`` and ``l`` are 0
    and all else is null. Games without a team name are left out.
    """
    shared_dir(games.sparkSession)
    met = _meetings(games, box).checkpoint()
    daily = met.groupBy("season", "team", "game_date").agg(*[F.sum(c).alias(c) for c in _SUMS])

    # Every team's standing before every day of its season, since opponents may not play on that day.
    every_day = daily.select("season", "team").distinct().join(daily.select("season", "game_date").distinct(), "season")
    before = Window.partitionBy("season", "team").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    standings = every_day.join(daily, ["season", "team", "game_date"], "left").select(
        "season", "team", "game_date", F.col("gp").isNotNull().alias("plays"), *[F.sum(c).over(before).alias(c) for c in _SUMS]
    )

    # How often each opponent was met before each of the team's days, and how good it was by then.
    pairs = met.select("season", "team", "opponent").distinct().join(daily.select("season", "team", "game_date"), ["season", "team"])
    so_far = Window.partitionBy("season", "team", "opponent").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    times = pairs.join(met.select("season", "team", "opponent", "game_date", "gp"), ["season", "team", "opponent", "game_date"], "left").select(
        "season", "team", "opponent", "game_date", F.sum("gp").over(so_far).alias("times")
    )
    strength = standings.select("season", F.col("team").alias("opponent"), "game_date", (F.col("w") / F.col("gp")).alias("share"))
    schedule = times.where("times > 0").join(strength, ["season", "opponent", "game_date"]).groupBy("season", "team", "game_date").agg(
        (F.sum(F.col("times") * F.col("share")) / F.sum("times")).alias("sos")
    )

    def a_game(total: str) -> Column:
        return F.when(F.col("gp") > 0, F.coalesce(F.col(total), F.lit(0)) / F.col("gp"))

    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("gp", "w", "l")]
    return standings.where("plays").join(schedule, ["season", "team", "game_date"], "left").select(
        "team", "game_date", *counts, a_game("w").alias("win_pct"), a_game("own").alias("ppg"), a_game("other").alias("oppg"), "sos",
        *[F.try_divide(F.col(made), F.col(tried)).alias(name) for name, made, tried in SHOTS],
        a_game("reboundsTotal").alias("rpg"), a_game("assists").alias("apg"),
    )
