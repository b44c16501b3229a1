"""Game-building jobs: feed parts, box games, cleaning, feed and log games, the master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.functions.ids import game_key, surrogate_id
from courtline.functions.matchups import parse_matchup
from courtline.functions.names import canonicalize
from courtline.operators import enrich, feed, games
from courtline.operators.clean import DEDUPE_KEYS, clean_games as _clean, quarantine
from courtline.operators.joins import first_per_key, with_global_position
from courtline.session import exists, new_output_dir
from courtline.sources.feed import FEED_FILES, REGULAR_PARTS, require_any_part, tag_feed_rows
from courtline.sources.sinks import add_changes, read_current
from courtline.sources.tables import read_table, table_path

#: First day of the season that is published on its own.
SEASON_START = "2025-01-01"


def _box_order():
    return [F.col("_ord")]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_box_score_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the four delivered box-score files, tagged regular or playoff by file."""
    box = _t(spark, data_dir, "box_scores")
    require_any_part(box, [f for f, _ in FEED_FILES])
    return tag_feed_rows(box)


def compact_box_score_parts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three regular-season parts as one untagged interim dataset; return it read back."""
    box = _t(spark, data_dir, "box_scores")
    require_any_part(box, REGULAR_PARTS)
    out_dir = out_dir or new_output_dir(spark, "interim_box_scores")
    box.where(F.col("source_file").isin(REGULAR_PARTS)).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(box.schema).parquet(out_dir)


def box_scores_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.box_scores_to_games(_t(spark, data_dir, "box_scores"), _t(spark, data_dir, "team_aliases"))


def prepared_box_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.prepare_box_games(_t(spark, data_dir, "box_scores"), _t(spark, data_dir, "team_aliases"))


def clean_box_games(spark: SparkSession, data_dir: str, keep_order: bool = False) -> DataFrame:
    """Accepted box games (see ``courtline.operators.clean``)."""
    out = _clean(prepared_box_games(spark, data_dir), _box_order())
    return out.select(*games.GAME_COLUMNS, *(["_ord"] if keep_order else []))


def clean_games(spark: SparkSession, data_dir: str, before: Observation | str = "games_before_cleaning",
                after: Observation | str = "games_after_cleaning") -> DataFrame:
    """Accepted box games, with the rows before and after cleaning counted as the result is computed.

    Pass two ``Observation`` objects to read the counts (``n_rows``) after the first action; what was removed is
    their difference. Otherwise, the session's query listeners get them under the default names.
    """
    count = F.count(F.lit(1)).alias("n_rows")
    accepted = _clean(prepared_box_games(spark, data_dir).observe(before, count), _box_order())
    return accepted.select(*games.GAME_COLUMNS).observe(after, count)


def quarantine_invalid_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted and rejected box games in one pass; return the rejected with their rule.

    Both sets come from one plan and are written once, split into ``status=accepted`` and
    ``status=quarantined`` folders.
    """
    q = quarantine(prepared_box_games(spark, data_dir), _box_order())
    q = q.select(*games.GAME_COLUMNS, "raw_date", "reason").withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    )
    out_dir = out_dir or new_output_dir(spark, "game_quarantine")
    q.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = spark.read.schema(q.schema).parquet(out_dir)
    return written.where(F.col("status") == "quarantined").select(*games.GAME_COLUMNS, "raw_date", "reason")


def normalize_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text of the three game sources with its parsed date."""
    raw = (
        _t(spark, data_dir, "box_scores").select(F.col("game_date").alias("raw"))
        .union(_t(spark, data_dir, "extra_games").select(F.col("date").alias("raw")))
        .union(_t(spark, data_dir, "player_gamelogs").select(F.col("GAME_DATE").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return with_game_date(raw, "raw", "game_date").select("raw", "game_date")


def _team_name_values(spark: SparkSession, data_dir: str) -> DataFrame:
    eg = _t(spark, data_dir, "extra_games")
    return (
        eg.select(F.lit("extra_games.home_team").alias("source"), F.col("home_team").alias("raw"))
        .union(eg.select(F.lit("extra_games.away_team"), F.col("away_team")))
        .union(_t(spark, data_dir, "team_stats").select(F.lit("team_stats.team"), F.col("team")))
        .union(_t(spark, data_dir, "rest_stats").select(F.lit("rest_stats.team_name"), F.col("team_name")))
        .union(_t(spark, data_dir, "schedule_rest").select(F.lit("schedule_rest.teams"), F.col("teams")))
    )


def canonicalize_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw team spelling of the feed and team tables with its canonical name."""
    raw = _team_name_values(spark, data_dir).select("raw").where(F.col("raw").isNotNull()).distinct()
    out = canonicalize(raw.withColumn("canonical", F.col("raw")), ["canonical"], _t(spark, data_dir, "team_aliases"))
    return out.select("raw", "canonical")


def parse_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw matchup of box scores and logs with its home and away codes."""
    raw = (
        _t(spark, data_dir, "box_scores").select(F.col("matchup").alias("raw"))
        .union(_t(spark, data_dir, "player_gamelogs").select(F.col("MATCHUP").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    mp = parse_matchup(F.col("raw"))
    return raw.select("raw", mp["home"].alias("home_code"), mp["away"].alias("away_code"), mp["parsed"].alias("parsed"))


def upsert_extra_games_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed's versions into the current-games table keyed by id; return the table.

    The newest version of each delivered id is added to the change log in ``out_dir``, and the table is
    the newest version per id in there, so applying the same rows again changes nothing.
    """
    rows = _t(spark, data_dir, "extra_games").where(F.col("id").isNotNull())
    out_dir = out_dir or new_output_dir(spark, "current_feed_games")
    add_changes(rows, out_dir, ["id"], [F.col("updated_at")])
    return read_current(spark, out_dir, rows.schema, ["id"], [F.col("updated_at")])


def feed_game_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every state that the feed has reported of its games and when it held; pass ``history_dir`` again to add later deliveries."""
    history_dir = history_dir or new_output_dir(spark, "feed_history")
    feed.add_to_history(_t(spark, data_dir, "extra_games"), history_dir)
    return feed.read_game_history(spark, history_dir)


def append_extra_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.append_extra_games(_t(spark, data_dir, "extra_games"), _t(spark, data_dir, "team_aliases"))


def gamelog_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.gamelog_to_games(_t(spark, data_dir, "player_gamelogs"), _t(spark, data_dir, "team_aliases"))


def surrogate_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stable 60-bit id per log-derived (date, matchup)."""
    g = gamelog_to_games(spark, data_dir).select(game_key(F.col("game_date"), F.col("matchup")).alias("game_key"))
    return g.distinct().withColumn("gameId", surrogate_id(F.col("game_key")))


def append_gamelog_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.append_gamelog_games(_t(spark, data_dir, "player_gamelogs"), _t(spark, data_dir, "team_aliases"))


def _attach(spark: SparkSession, data_dir: str, g: DataFrame, table: str, family: enrich.Family) -> DataFrame:
    return enrich.attach_sides(g, _t(spark, data_dir, table), family, _t(spark, data_dir, "team_aliases"))


def join_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attach(spark, data_dir, clean_box_games(spark, data_dir), "team_stats", enrich.TEAM_STATS)


def join_rest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attach(spark, data_dir, clean_box_games(spark, data_dir), "rest_stats", enrich.REST_STATS)


def join_schedule_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attach(spark, data_dir, clean_box_games(spark, data_dir), "schedule_rest", enrich.SCHEDULE_REST)


def sort_games_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned games with their 1-based position by (date nulls last, gameId)."""
    g = clean_box_games(spark, data_dir)
    return with_global_position(g, [F.col("game_date").asc_nulls_last(), F.col("gameId").asc()])


def all_source_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box, feed and log games stacked by name; feed-only columns are null elsewhere."""
    box = clean_box_games(spark, data_dir)
    fd = append_extra_games(spark, data_dir)
    lg = append_gamelog_games(spark, data_dir)
    return box.unionByName(fd, allowMissingColumns=True).unionByName(lg, allowMissingColumns=True)


def dedupe_cross_source_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One game per (date, home, away) across sources: box first, then feed, then logs."""
    box = clean_box_games(spark, data_dir, keep_order=True).select(
        *games.GAME_COLUMNS, F.struct(F.lit(1).alias("rank"), F.col("_ord").alias("ord"),
                                      F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("id"),
                                      F.lit(None).cast("string").alias("m")).alias("_pick"),
        F.lit("box").alias("source"))
    fd = append_extra_games(spark, data_dir).select(
        *games.GAME_COLUMNS, F.struct(F.lit(2).alias("rank"), F.lit(None).cast("bigint").alias("ord"),
                                      F.col("updated_at").alias("ts"), F.col("id").alias("id"),
                                      F.lit(None).cast("string").alias("m")).alias("_pick"),
        F.lit("feed").alias("source"))
    lg = append_gamelog_games(spark, data_dir).select(
        *games.GAME_COLUMNS, F.struct(F.lit(3).alias("rank"), F.lit(None).cast("bigint").alias("ord"),
                                      F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("id"),
                                      F.col("matchup").alias("m")).alias("_pick"),
        F.lit("log").alias("source"))
    allg = box.unionByName(fd).unionByName(lg)
    return first_per_key(allg, DEDUPE_KEYS, [F.col("_pick")]).drop("_pick")


def build_master_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master: all source games with team, rest and schedule figures for both sides."""
    return attach_team_figures(spark, data_dir, all_source_games(spark, data_dir))


def attach_team_figures(spark: SparkSession, data_dir: str, games: DataFrame) -> DataFrame:
    """Games with the team, rest and schedule figures of both sides; a table that was not delivered adds no columns."""
    families = {"team_stats": enrich.TEAM_STATS, "rest_stats": enrich.REST_STATS, "schedule_rest": enrich.SCHEDULE_REST}
    for table, family in families.items():
        if exists(spark, table_path(data_dir, table)):
            games = _attach(spark, data_dir, games, table, family)
    return games


def since(games: DataFrame, cutoff: str) -> DataFrame:
    """Games on or after the cut-off date."""
    return games.where(F.col("game_date") >= F.lit(cutoff).cast("date"))


def current_season_games(spark: SparkSession, data_dir: str, cutoff: str = SEASON_START) -> DataFrame:
    """Master games on or after the cut-off date."""
    return since(build_master_games(spark, data_dir), cutoff)


def publish_master_games(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = SEASON_START) -> DataFrame:
    """Write the master to ``out_dir/master`` and its current season to ``out_dir/current_season``; return the master.

    The master is computed once, and the season is cut from what was written. A season without games is not
    written, so the last one published stays.
    """
    out_dir = out_dir or new_output_dir(spark, "published_games")
    master = build_master_games(spark, data_dir)
    master.write.mode("overwrite").parquet(f"{out_dir}/master")
    written = spark.read.schema(master.schema).parquet(f"{out_dir}/master")
    season = since(written, cutoff)
    if not season.isEmpty():
        season.write.mode("overwrite").parquet(f"{out_dir}/current_season")
    return written
