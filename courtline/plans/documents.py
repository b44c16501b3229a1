"""Injury-report and web-page jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.operators import documents as D
from courtline.operators import feed
from courtline.operators import html as H
from courtline.operators.absences import missing_points
from courtline.operators.joins import last_per_key
from courtline.session import new_output_dir
from courtline.sources.tables import read_table

# Site headers of the referee table and the column each one becomes.
REFEREE_HEADERS = {
    "RANK": ("rank", "double"),
    "REFEREE": ("referee", "string"),
    "ROLE": ("role", "string"),
    "GENDER": ("gender", "string"),
    "EXPERIENCE (YEARS)": ("experience_years", "bigint"),
    "GAMES OFFICIATED": ("games_officiated", "bigint"),
    "HOME TEAM WIN%": ("home_team_win_pct", "double"),
    "HOME TEAM POINTS DIFFERENTIAL": ("home_team_points_differential", "double"),
    "TOTAL POINTS PER GAME": ("total_points_per_game", "double"),
    "CALLED FOULS PER GAME": ("called_fouls_per_game", "double"),
    "FOUL% AGAINST ROAD TEAMS": ("foul_pct_against_road_teams", "double"),
    "FOUL% AGAINST HOME TEAMS": ("foul_pct_against_home_teams", "double"),
    "FOUL DIFFERENTIAL (Ag.Rd Tm) - (Ag. Hm Tm)": ("foul_differential_road_minus_home", "double"),
    "Unnamed: 13": ("unnamed_13", "double"),
}

# Site headers of the team statistics table and the column each one becomes.
TEAM_STATS_HEADERS = {
    "RANK": ("rank", "double"),
    "TEAM": ("team", "string"),
    "CONF": ("conf", "string"),
    "DIVISION": ("division", "string"),
    "GP": ("gp", "bigint"),
    "PPG": ("ppg", "double"),
    "oPPG": ("oppg", "double"),
    "pDIFF": ("pdiff", "double"),
    "PACE": ("pace", "double"),
    "oEFF": ("oeff", "double"),
    "dEFF": ("deff", "double"),
    "eDIFF": ("ediff", "double"),
    "SoS": ("sos", "double"),
    "rSoS": ("rsos", "double"),
    "SAR": ("sar", "double"),
    "CONS": ("cons", "double"),
    "A4F": ("a4f", "double"),
    "W": ("w", "bigint"),
    "L": ("l", "bigint"),
    "WIN%": ("win_pct", "double"),
    "eWIN%": ("ewin_pct", "double"),
    "pWIN%": ("pwin_pct", "double"),
    "ACH": ("ach", "double"),
    "STRK": ("strk", "bigint"),
}


def _t(spark, d, name):
    t = read_table(spark, d, name)
    # Pages and report text are parsed with regular expressions row by row.
    return t


def classify_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.classify_report_lines(_t(spark, data_dir, "report_text"))


def parse_injury_reports_spaced(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse line-layout reports and write the entries table; return it."""
    entries = D.parse_spaced(_t(spark, data_dir, "report_text"))
    out_dir = out_dir or new_output_dir(spark, "injury_entries_spaced")
    entries.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(entries.schema).parquet(out_dir)


def parse_injury_reports_compact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse run-together reports and write the entries table; return it."""
    entries = D.parse_compact(_t(spark, data_dir, "report_text"))
    out_dir = out_dir or new_output_dir(spark, "injury_entries_compact")
    entries.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(entries.schema).parquet(out_dir)


def list_injury_report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.report_links(_t(spark, data_dir, "web_pages"))


def latest_injury_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.latest_link(D.report_links(_t(spark, data_dir, "web_pages")))


def latest_player_injury_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's entry from the newest report listing them (time, then doc, then entry)."""
    pages = _t(spark, data_dir, "report_text")
    timed = D.timed_entries(D.parse_spaced(pages), pages)
    return last_per_key(timed, ["player_name"], D.status_order()).select(*D.STATUS_COLUMNS)


def _known_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _t(spark, data_dir, "report_text")
    return D.entries_of_known_teams(D.timed_entries(D.parse_any_layout(pages), pages), _t(spark, data_dir, "team_aliases"))


def _attach_to_feed_games(spark: SparkSession, data_dir: str, reports: DataFrame, figures: list[str]) -> DataFrame:
    """Current feed games with the figures of both sides' reports of the day."""
    games = feed.prepare_feed_games(feed.latest_versions(_t(spark, data_dir, "extra_games")), _t(spark, data_dir, "team_aliases"))
    games = games.select("id", "game_date", "home_team", "away_team")
    for side in ("home", "away"):
        own = (F.col("game_date") == F.col("_day")) & (F.col(f"{side}_team") == F.col("_team"))
        one = reports.select("_team", "_day", *[F.col(c).alias(f"{side}_{c}") for c in figures])
        games = games.join(one, own, "left").drop("_team", "_day")
    return games


def game_day_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current feed game, how many players each side listed in its newest report of the game's day."""
    reports = D.newest_team_reports(_known_entries(spark, data_dir))
    return _attach_to_feed_games(spark, data_dir, reports, ["doc_id", "listed", "out", "doubtful", "questionable"])


def absent_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current feed game, the points a game that each side misses through players listed as out that day."""
    entries = _known_entries(spark, data_dir)
    logs = with_game_date(_t(spark, data_dir, "player_gamelogs"), "GAME_DATE", "day")
    played = logs.groupBy(F.col("PLAYER_ID").alias("player_id"), "Game_ID").agg(F.min("day").alias("day"), F.max("PTS").alias("points"))
    missing = missing_points(D.newest_team_reports(entries), entries, _t(spark, data_dir, "rosters"),
                             played.where("day is not null").drop("Game_ID"))
    return _attach_to_feed_games(spark, data_dir, missing, ["points_out", "unknown_out"])


def latest_report_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each index page, the parsed entries of its newest report (if that report landed)."""
    pages = _t(spark, data_dir, "report_text")
    newest = D.latest_link(D.report_links(_t(spark, data_dir, "web_pages"))).select("page_id", "url", "report_time")
    docs = pages.groupBy("doc_id").agg(F.min("report_url").alias("url"))
    entries = D.parse_spaced(pages).join(docs, "doc_id")
    out = newest.join(entries, "url").select(
        "page_id", "url", "report_time", "doc_id", "entry_no", "game", "team", "player_name", "status", "reason"
    )
    out_dir = out_dir or new_output_dir(spark, "newest_report_entries")
    out.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(out.schema).parquet(out_dir)


def injury_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _t(spark, data_dir, "report_text")
    lines = D.classify_report_lines(pages).groupBy("doc_id").agg(
        F.count_distinct("page_no").alias("pages"),
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in ("game", "team", "player")],
    )
    ent = D.parse_spaced(pages).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(~F.col("status").isin(D.STATUSES)).alias("unknown_status"),
        F.count_if(F.col("team").isNull()).alias("no_team"),
        F.count_if(F.col("game").isNull()).alias("no_game"),
    )
    out = lines.join(ent, "doc_id", "left").fillna(0, subset=["entries", "unknown_status", "no_team", "no_game"])
    return out.select("doc_id", "pages", "lines", "game_lines", "team_lines", "player_lines", "entries",
                      "unknown_status", "no_team", "no_game")


def extract_html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.table_cells(_t(spark, data_dir, "web_pages"))


def _scrape(pages: DataFrame, path_prefix: str, key_header: str, headers: dict, keep: list[str]) -> DataFrame:
    path = F.try_parse_url(F.col("url"), F.lit("PATH"))
    chosen = pages.where(path.startswith(path_prefix))
    rows = H.table_rows(chosen, keep=keep).where(F.array_contains("headers", key_header))
    cols = []
    for header, (name, typ) in headers.items():
        v = H.column_by_header(F.col("headers"), F.col("cells"), header)
        if typ == "string":
            cols.append(v.alias(name))
        elif typ == "bigint":
            number = v.try_cast("double")
            cols.append(F.when(number == F.floor(number), number.try_cast("bigint")).alias(name))  # 12.7 is no count
        else:
            cols.append(v.try_cast("double").alias(name))
    return rows.select("page_id", "row_no", *keep, *cols)


def scrape_referee_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed referee rows from landed referee pages; written as a table and returned."""
    out = _scrape(_t(spark, data_dir, "web_pages"), "/referee-stats", "REFEREE", REFEREE_HEADERS, [])
    out_dir = out_dir or new_output_dir(spark, "referee_stats")
    out.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(out.schema).parquet(out_dir)


def scrape_team_stats_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed team-statistics rows per landed page, with the page's fetch time as snapshot time.

    Each snapshot time is written to a folder of its own.
    """
    out = team_stats_rows(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "team_stats_snapshots")
    folder = F.date_format("snapshot_at", "yyyy-MM-dd_HH-mm-ss").alias("snapshot")
    out.select("*", folder).write.mode("overwrite").partitionBy("snapshot").parquet(out_dir)
    return spark.read.schema(out.schema).parquet(out_dir).select(*out.columns)


def team_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows of all landed team-statistics pages, not written."""
    pages = _t(spark, data_dir, "web_pages").withColumn("snapshot_at", F.col("fetched_at"))
    return _scrape(pages, "/team-stats", "TEAM", TEAM_STATS_HEADERS, ["snapshot_at"])
