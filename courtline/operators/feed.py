"""The second game source: a change feed of game versions keyed by feed id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.functions.names import canonicalize
from courtline.operators.clean import clean_games, rule_counts
from courtline.operators.games import GAME_COLUMNS
from courtline.operators.joins import last_per_key
from courtline.sources.sinks import add_changes, read_current

FEED_CARRIED = ["id", "season", "status", "period", "postseason", "updated_at"]

#: What the feed tells about a game; a version that changes none of it is no new state.
STATE = ["date", "season", "status", "period", "postseason", "home_team", "away_team", "home_score", "away_score"]

STATE_SCHEMA = """id bigint, state_no bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, date string, season bigint, status string,
    period bigint, postseason boolean, home_team string, away_team string, home_score bigint, away_score bigint, n_versions bigint"""


def feed_order_cols():
    """Among valid feed games of one key the earliest update wins, then the smallest id."""
    return [F.col("updated_at"), F.col("id")]


def latest_versions(feed: DataFrame) -> DataFrame:
    """Current row per feed id: the greatest ``updated_at`` wins (null ranks lowest).

    Exact repeats collapse. A partial aggregation, so one hot id cannot overload a task.
    """
    return last_per_key(feed.where(F.col("id").isNotNull()), ["id"], [F.col("updated_at")])


def prepare_feed_games(current: DataFrame, aliases: DataFrame, season_type: str = "regular") -> DataFrame:
    """Current feed rows in game layout: date parsed, names canonical, tagged, before cleaning."""
    g = with_game_date(current.withColumnRenamed("date", "raw_date"), "raw_date", "game_date")
    g = canonicalize(g, ["home_team", "away_team"], aliases)
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return g.select(
        null_l.alias("gameId"),
        "game_date",
        null_s.alias("season_year"),
        "home_team",
        "away_team",
        null_s.alias("home_team_code"),
        null_s.alias("away_team_code"),
        "home_score",
        "away_score",
        F.lit(season_type).alias("season_type"),
        null_s.alias("matchup"),
        *FEED_CARRIED,
        "raw_date",
    )


def append_extra_games(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Feed games ready to append: current version, cleaned, first per key by (updated_at, id)."""
    g = prepare_feed_games(latest_versions(feed), aliases)
    return clean_games(g, feed_order_cols()).select(*GAME_COLUMNS, *FEED_CARRIED)


def feed_rule_counts(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    return rule_counts(prepare_feed_games(latest_versions(feed), aliases), "feed")


def game_states(versions: DataFrame) -> DataFrame:
    """The states that each game went through, with the time from which and until which each held.

    ``versions`` has one row per ``id`` and ``updated_at``. Neighbours that say the same are one state; one that returns
    after another is a new one. ``n_versions`` counts the versions of the game that were known.
    """
    game = Window.partitionBy("id")
    in_time, state = game.orderBy("updated_at"), F.struct(*STATE)
    told = versions.withColumns({"_new": ~state.eqNullSafe(F.lag(state).over(in_time)), "n_versions": F.count("*").over(game)})
    return told.where("_new").select(
        "id", F.row_number().over(in_time).cast("bigint").alias("state_no"), F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_time).alias("valid_to"), *STATE, "n_versions",
    )


def add_to_history(versions: DataFrame, path: str) -> None:
    """Add newly arrived feed versions, late and repeated ones too, to the history of game states at ``path``.

    ``path/versions`` keeps every version, as a late one may split a period that was saved as one. Only the games that
    arrived are worked out again. New versions never make a game's states fewer, so each state number is simply
    replaced by what was found from more versions. A run that stops midway is mended by repeating it.
    """
    versions = versions.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull()).select("id", "updated_at", *STATE)
    add_changes(versions, f"{path}/versions", ["id", "updated_at"], [])
    known = read_current(versions.sparkSession, f"{path}/versions", versions.schema, ["id", "updated_at"], [])
    arrived = known.join(versions.select("id").distinct(), "id", "left_semi")
    add_changes(game_states(arrived), f"{path}/states", ["id", "state_no"], [F.col("n_versions")])


def read_game_history(spark: SparkSession, path: str) -> DataFrame:
    """Every state of every game in the history at ``path``; at a time t, those hold that began by t and end later or never."""
    return read_current(spark, f"{path}/states", STATE_SCHEMA, ["id", "state_no"], [F.col("n_versions")]).drop("n_versions")
