"""Game tables of other providers, read without being told what their columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.functions.names import canonicalize
from courtline.operators.clean import clean_games

#: Names under which providers deliver each column; the first that is present counts.
KNOWN_NAMES = {
    "home_team": ["home_team", "team_home", "home", "home_team_name"],
    "away_team": ["away_team", "team_away", "away", "away_team_name"],
    "home_score": ["home_score", "pts_home", "score_home", "home_pts"],
    "away_score": ["away_score", "pts_away", "score_away", "away_pts"],
}


def find_game_columns(columns: list[str]) -> dict[str, str]:
    """Which of ``columns`` holds each side, score and date of a game; case does not matter.

    The date is in ``game_date``, else in the first column with ``date`` in its name. A table that lacks one of
    them cannot hold games, and raises an error that names what is missing.
    """
    present = {name.lower(): name for name in reversed(columns)}
    found = {role: next((present[n] for n in names if n in present), None) for role, names in KNOWN_NAMES.items()}
    found["game_date"] = present.get("game_date") or next((c for c in columns if "date" in c.lower()), None)
    if missing := [role for role, name in found.items() if name is None]:
        raise ValueError(f"no column for {', '.join(missing)} among {', '.join(columns)}")
    return found


def foreign_games(table: DataFrame, aliases: DataFrame, date_formats: list[str] | None = None, season_type: str = "regular") -> DataFrame:
    """Clean games of one provider's table, which has an ``id`` and columns that ``find_game_columns`` knows.

    ``date_formats`` replaces the usual list of formats, for providers whose dates would be misread: ``3/4/2021`` is
    4 March unless ``["d/M/yyyy"]`` is given. Of games with equal date and sides the smallest id stays; a row without
    id stays only if no other has its date and sides.
    """
    found = find_game_columns(table.columns)
    games = table.select(
        F.col("id").cast("bigint").alias("id"), F.col(f"`{found['game_date']}`").cast("string").alias("raw_date"),
        *[F.col(f"`{found[c]}`").alias(c) for c in ("home_team", "away_team")],
        *[F.col(f"`{found[c]}`").try_cast("bigint").alias(c) for c in ("home_score", "away_score")],
    )
    games = canonicalize(with_game_date(games, "raw_date", formats=date_formats), ["home_team", "away_team"], aliases)
    return clean_games(games, [F.col("id").isNull(), F.col("id")]).select(
        "id", "game_date", "home_team", "away_team", "home_score", "away_score", F.lit(season_type).alias("season_type")
    )
