"""Box-score rows to games, and games from player logs.

``box_scores_to_games`` is one partial aggregation and one window, with no join against
the fact table and no per-game lists:

1. per ``(gameId, teamTricode)``: the first row (by feed order), the row count, the summed
   points and the points rebuilt from made shots (a partial aggregation, so a game or a
   block of repeated rows holding a large share of the feed is pre-reduced on every mapper);
2. a window over each game's few per-code rows finds the game's first row, reads the side
   codes from its matchup (or, when unreadable, takes the two codes present, first seen is
   home) and sums the per-code totals of each side. The per-code row carrying the game's
   first row then becomes the game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.functions.ids import game_key, surrogate_id
from courtline.functions.matchups import parse_matchup
from courtline.functions.names import canonicalize, lookup_codes
from courtline.functions.text import strip_ws
from courtline.sources.feed import feed_order, tag_all_rows

GAME_COLUMNS = [
    "gameId", "game_date", "season_year", "home_team", "away_team", "home_team_code",
    "away_team_code", "home_score", "away_score", "season_type", "matchup",
]

REQUIRED_BOX_COLUMNS = ["gameId", "game_date", "matchup", "teamTricode", "points"]


def require_columns(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def side_totals(box: DataFrame, *also: str) -> DataFrame:
    """Per (gameId, teamTricode, *also): first row, rows, points (null if all null) and rebuilt points.

    ``box`` must carry ``_ord`` (feed order) and ``season_type``. The feed is first reduced per distinct
    text, with numbers only to keep, so that Spark hashes it and never sorts it. The first row is then
    found among those few.
    """
    texts = ["game_date", "season_year", "matchup", "season_type"]
    rebuilt = 2 * _z("fieldGoalsMade") + _z("threePointersMade") + _z("freeThrowsMade")
    reduced = (
        box.where(F.col("gameId").isNotNull())
        .groupBy("gameId", "teamTricode", *also, *texts)
        .agg(
            F.min("_ord").alias("ord"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("points").alias("pts"),
            F.sum(rebuilt).alias("rebuilt"),
        )
    )
    return sum_totals(reduced.withColumn("first", F.struct("ord", *texts)), *also)


def sum_totals(parts: DataFrame, *also: str) -> DataFrame:
    """Add up totals of parts of the feed, as ``side_totals`` gives them."""
    return parts.groupBy("gameId", "teamTricode", *also).agg(
        F.min("first").alias("first"), *[F.sum(c).alias(c) for c in ("n_rows", "pts", "rebuilt")]
    )


def codes_with_sides(per_code: DataFrame) -> DataFrame:
    """Per (gameId, code) totals (``side_totals``) with the game's first row and side codes.

    Games whose sides cannot be told get null side codes.
    """
    game = Window.partitionBy("gameId")
    coded = F.when(F.col("teamTricode").isNotNull(), F.struct(F.col("first.ord").alias("o"), F.col("teamTricode").alias("c")))
    staged = (
        per_code.withColumn("_g", F.min("first").over(game))
        .withColumn("_ncodes", F.count("teamTricode").over(game))
        .withColumn("_c1", F.min(coded).over(game))
        .withColumn("_c2", F.max(coded).over(game))
        .withColumn("_m", strip_ws(F.col("_g.matchup")))
    )
    mp = parse_matchup(F.col("_m"))
    two = F.col("_ncodes") == 2
    return staged.select(
        "gameId", "teamTricode", "first", "n_rows", "pts", "rebuilt",
        F.col("_g.ord").alias("_ord"),
        F.col("_g.game_date").alias("game_date"),
        F.col("_g.season_year").alias("season_year"),
        F.col("_g.season_type").alias("season_type"),
        F.col("_m").alias("matchup"),
        F.when(mp["parsed"], mp["home"]).when(two, F.col("_c1.c")).alias("home_team_code"),
        F.when(mp["parsed"], mp["away"]).when(two, F.col("_c2.c")).alias("away_team_code"),
    )


def _side_sum(field: str, side_code: str):
    return F.coalesce(
        F.sum(F.when(F.col("teamTricode") == F.col(side_code), F.col(field))).over(Window.partitionBy("gameId")),
        F.lit(0),
    ).cast("bigint")


def box_scores_to_games(box: DataFrame, aliases: DataFrame, keep_order: bool = False) -> DataFrame:
    """Roll player rows up to games: sides, codes, names and summed points.

    ``box`` is the raw feed table. Rows with a null gameId are dropped. When both sides sum
    to 0, points are rebuilt as 2*FGM + 3PM + FTM. Names are the exact alias lookup of the
    codes. With ``keep_order`` the first row's feed position stays as ``_ord``.
    """
    require_columns(box, REQUIRED_BOX_COLUMNS + ["season_year", "source_file", "source_line"])
    tagged = tag_all_rows(box).withColumn("_ord", feed_order(F.col("source_file"), F.col("source_line")))
    return games_from_code_totals(side_totals(tagged), aliases, keep_order)


def games_from_code_totals(per_code: DataFrame, aliases: DataFrame, keep_order: bool = False) -> DataFrame:
    """Games from per (gameId, code) totals; the second half of ``box_scores_to_games``."""
    rows = codes_with_sides(per_code)
    sums = rows.select(
        "*",
        _side_sum("pts", "home_team_code").alias("_hp"),
        _side_sum("pts", "away_team_code").alias("_ap"),
        _side_sum("rebuilt", "home_team_code").alias("_hr"),
        _side_sum("rebuilt", "away_team_code").alias("_ar"),
    )
    both_zero = (F.col("_hp") == 0) & (F.col("_ap") == 0)
    games = sums.where(
        (F.col("first.ord") == F.col("_ord")) & F.col("home_team_code").isNotNull() & F.col("away_team_code").isNotNull()
    ).select(
        "gameId",
        "game_date",
        "season_year",
        F.col("home_team_code").alias("home_team"),
        F.col("away_team_code").alias("away_team"),
        "home_team_code",
        "away_team_code",
        F.when(both_zero, F.col("_hr")).otherwise(F.col("_hp")).alias("home_score"),
        F.when(both_zero, F.col("_ar")).otherwise(F.col("_ap")).alias("away_score"),
        "season_type",
        "matchup",
        "_ord",
    )
    games = lookup_codes(games, ["home_team", "away_team"], aliases)
    return games if keep_order else games.drop("_ord")


def prepare_box_games(box: DataFrame, aliases: DataFrame) -> DataFrame:
    """Games as cleaning sees them: parsed date, canonical names, ``raw_date`` and ``_ord`` kept."""
    return prepare_games_frame(box_scores_to_games(box, aliases, keep_order=True), aliases)


def prepare_games_frame(g: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse the raw game date (kept as ``raw_date``) and canonicalise both team names."""
    g = with_game_date(g.withColumn("raw_date", F.col("game_date")), "raw_date", "game_date")
    return canonicalize(g, ["home_team", "away_team"], aliases)


def gamelog_to_games(logs: DataFrame, aliases: DataFrame, season_year: str = "2025-26",
                     season_type: str = "regular") -> DataFrame:
    """Scoreless games from player logs: one per distinct (date, trimmed matchup).

    Both teams' players log the same game, once as ``A @ B`` and once as ``B vs. A``; the
    two forms stay two rows. Unreadable matchups are dropped. Season labels are constants.
    """
    base = (
        with_game_date(logs, "GAME_DATE", "game_date")
        .select("game_date", strip_ws(F.col("MATCHUP")).alias("matchup"))
        .where(F.col("game_date").isNotNull() & F.col("matchup").isNotNull())
        .distinct()
    )
    mp = parse_matchup(F.col("matchup"))
    games = base.where(mp["parsed"]).select(
        F.lit(None).cast("bigint").alias("gameId"),
        "game_date",
        F.lit(season_year).alias("season_year"),
        mp["home"].alias("home_team"),
        mp["away"].alias("away_team"),
        mp["home"].alias("home_team_code"),
        mp["away"].alias("away_team_code"),
        F.lit(None).cast("bigint").alias("home_score"),
        F.lit(None).cast("bigint").alias("away_score"),
        F.lit(season_type).alias("season_type"),
        "matchup",
    )
    return lookup_codes(games, ["home_team", "away_team"], aliases)


def with_surrogate_ids(games: DataFrame) -> DataFrame:
    """Set gameId from the MD5 of ``<date>_<matchup>``."""
    return games.withColumn("gameId", surrogate_id(game_key(F.col("game_date"), F.col("matchup"))))


def append_gamelog_games(logs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Log-derived games ready to append: canonical sides, surrogate ids, null scores kept."""
    g = gamelog_to_games(logs, aliases)
    return with_surrogate_ids(canonicalize(g, ["home_team", "away_team"], aliases)).select(*GAME_COLUMNS)
