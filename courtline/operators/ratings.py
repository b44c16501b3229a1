"""Season figures rebuilt from cleaned games: records, rest days and ratings.

Everything starts from the "team view" of the games: each game becomes two rows, one per
side, with the side's and the opponent's score. Aggregations over team views are partial
aggregations, so a team playing a large share of all games is pre-reduced on every mapper.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The per-season solver runs in Python workers; ship it by value so that workers need
# numpy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def team_view(games: DataFrame) -> DataFrame:
    """Two rows per game: ``team, opponent, own, opp, at_home`` plus the game's keys."""
    keep = ["gameId", "game_date", "season_year", "season_type"]
    home = games.select(*keep, F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                        F.col("home_score").alias("own"), F.col("away_score").alias("opp"), F.lit(True).alias("at_home"))
    away = games.select(*keep, F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                        F.col("away_score").alias("own"), F.col("home_score").alias("opp"), F.lit(False).alias("at_home"))
    return home.unionByName(away)


def team_records(games: DataFrame) -> DataFrame:
    """Per (season, season type, team): games, wins, losses, scoring averages, win share."""
    tv = team_view(games).where(F.col("team").isNotNull())
    out = tv.groupBy("season_year", "season_type", "team").agg(
        F.count(F.lit(1)).alias("GP"),
        F.count_if(F.col("own") > F.col("opp")).alias("W"),
        F.count_if(F.col("own") < F.col("opp")).alias("L"),
        F.avg("own").alias("PPG"),
        F.avg("opp").alias("oPPG"),
    )
    return out.select(
        "season_year", "season_type", "team", "GP", "W", "L", "PPG", "oPPG",
        (F.col("PPG") - F.col("oPPG")).alias("pDIFF"), (F.col("W") / F.col("GP")).alias("win_pct"),
    )


def rest_day_counts(games: DataFrame) -> DataFrame:
    """Per (season, team): games by days since the team's previous game that season.

    The gap is a ``lag`` over the team's games of one season, a window bounded by the
    season's schedule rather than by the size of the feed.
    """
    tv = team_view(games).where(F.col("team").isNotNull())
    w = Window.partitionBy("season_year", "team").orderBy("game_date", "gameId")
    gap = F.datediff(F.col("game_date"), F.lag("game_date").over(w))
    tv = tv.withColumn("gap", gap)
    return tv.groupBy("season_year", "team").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("gap") == 0).alias("same_day"),
        F.count_if(F.col("gap") == 1).alias("b2b"),
        F.count_if(F.col("gap") == 2).alias("one_day_rest"),
        F.count_if(F.col("gap") == 3).alias("two_days_rest"),
        F.count_if(F.col("gap") >= 4).alias("three_plus_rest"),
        F.count_if((F.col("gap") == 1) & F.col("at_home")).alias("b2b_home"),
        F.count_if((F.col("gap") == 1) & ~F.col("at_home")).alias("b2b_road"),
    )


SRS_SCHEMA = "season_year string, team string, games long, avg_margin double, rating double, sos double"


def _solve_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its (team, opponent, games, margin sum) pairs.

    Solves ``games_t * r_t - sum_o n_to * r_o = margin_t`` with ratings summing to zero:
    the graph Laplacian plus the all-ones matrix is invertible exactly when the season's
    team graph is connected; disconnected seasons are left out.
    """
    season = pdf["season_year"].iloc[0]
    teams = sorted(set(pdf["team"]) | set(pdf["opponent"]))
    ix = {t: i for i, t in enumerate(teams)}
    k = len(teams)
    adj = np.zeros((k, k))
    margin = np.zeros(k)
    for t, o, n, m in zip(pdf["team"], pdf["opponent"], pdf["n"], pdf["margin"]):
        adj[ix[t], ix[o]] += n
        margin[ix[t]] += m
    games = adj.sum(axis=1)
    seen, stack = {0}, [0]
    while stack:
        i = stack.pop()
        for j in np.nonzero(adj[i] + adj[:, i])[0]:
            if j not in seen:
                seen.add(int(j))
                stack.append(int(j))
    if len(seen) != k or np.any(games == 0):
        return pd.DataFrame(columns=["season_year", "team", "games", "avg_margin", "rating", "sos"])
    lap = np.diag(games) - adj
    rating = np.linalg.solve(lap + np.ones((k, k)), margin)
    avg = margin / games
    return pd.DataFrame({
        "season_year": season, "team": teams, "games": games.astype("int64"),
        "avg_margin": avg, "rating": rating, "sos": rating - avg,
    })


def simple_rating_system(games: DataFrame) -> DataFrame:
    """Margin-of-victory ratings adjusted for opponents, per season (regular season games).

    The games are first reduced with Spark to one row per (season, team, opponent); each
    season's solve then sees at most teams x teams rows, whatever the number of games.
    """
    regular = games.where(
        (F.col("season_type") == "regular") & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    )
    tv = team_view(regular)
    pairs = tv.groupBy("season_year", "team", "opponent").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("own") - F.col("opp")).cast("double").alias("margin")
    )
    return pairs.groupBy("season_year").applyInPandas(_solve_season, schema=SRS_SCHEMA)
