"""Streaming jobs run over a data folder's tables until their input is consumed.

``work_dir`` holds a job's sink and checkpoint. Pass the same folder again to go on where the last run ended;
without one, a new folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtline.operators.games import GAME_COLUMNS
from courtline.operators.history import append_new_reports, read_history
from courtline.session import new_output_dir
from courtline.sources.tables import read_table
from courtline.streaming import jobs
from courtline.streaming.common import stream_path


def _source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, StructType]:
    return stream_path(data_dir, table), read_table(spark, data_dir, table).schema


def _folders(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or new_output_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_extra_games_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current version of every feed game."""
    return jobs.feed_upsert(spark, *_source(spark, data_dir, "extra_games"), *_folders(spark, "feed_upsert_stream", work_dir))


def stream_standings(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The league table of every season in the feed."""
    aliases, franchises = read_table(spark, data_dir, "team_aliases"), read_table(spark, data_dir, "franchises")
    folders = _folders(spark, "standings_stream", work_dir)
    return jobs.feed_standings(spark, *_source(spark, data_dir, "extra_games"), aliases, franchises, *folders)


def stream_game_feed_watermarked(spark: SparkSession, data_dir: str, work_dir: str | None = None, lateness: str = "2 days") -> DataFrame:
    """Finished games and their points per day of the feed's updates; days close ``lateness`` after their end."""
    folder = work_dir or new_output_dir(spark, "feed_days_stream")
    return jobs.closing_day_totals(spark, *_source(spark, data_dir, "extra_games"), folder, lateness)


def stream_box_scores_to_games(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One row per game, rolled up from box-score rows."""
    aliases = read_table(spark, data_dir, "team_aliases")
    folders = _folders(spark, "box_games_stream", work_dir)
    return jobs.box_games_rollup(spark, *_source(spark, data_dir, "box_scores"), aliases, *folders).select(*GAME_COLUMNS)


def stream_daily_game_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned games and their points per day."""
    aliases = read_table(spark, data_dir, "team_aliases")
    folders = _folders(spark, "daily_totals_stream", work_dir)
    return jobs.daily_totals(spark, *_source(spark, data_dir, "box_scores"), aliases, *folders)


def stream_injury_report_rows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Entries of all injury reports."""
    return jobs.report_entries(spark, *_source(spark, data_dir, "report_text"), *_folders(spark, "report_stream", work_dir))


def stream_latest_player_status(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The newest injury status of every player."""
    folders = _folders(spark, "player_status_stream", work_dir)
    return jobs.latest_player_status(spark, *_source(spark, data_dir, "report_text"), *folders)


def incremental_injury_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Add the landed reports not yet in the history folder; return the whole history.

    Runs twice over the landed pages: the second run finds nothing new, which is what a
    scheduled re-run or a restart after a stop sees.
    """
    history_dir = history_dir or new_output_dir(spark, "injury_history")
    pages = read_table(spark, data_dir, "report_text")
    append_new_reports(spark, pages, history_dir)
    append_new_reports(spark, pages, history_dir)
    return read_history(spark, history_dir)
