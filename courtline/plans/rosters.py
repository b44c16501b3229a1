"""Player game logs by roster: collection, per-team export and trade checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.matchups import parse_matchup
from courtline.session import new_output_dir
from courtline.sources.sinks import read_csv, write_csv
from courtline.sources.tables import read_table

LOG_COLUMNS = ["PLAYER_ID", "season", "Game_ID", "GAME_DATE", "MATCHUP", "WL", "MIN", "PTS", "REB", "AST",
               "FG_PCT", "FG3_PCT", "FT_PCT"]
TRACKED = ["GAME_DATE", "MATCHUP", "MIN", "PTS", "REB", "AST", "FG_PCT", "FG3_PCT", "FT_PCT"]


def roster_logs(rosters: DataFrame, logs: DataFrame, franchises: DataFrame, season: str,
                team_ids: list[int] | None = None) -> DataFrame:
    """Every rostered player's season log, stamped with the roster's team id and code.

    A player on two rosters gets each log row once per roster, stamped with that roster's
    team even for games before the move. The join is on (player, season), both sides grow
    with the data, so it is a shuffle join; the 30-row franchise list is broadcast.
    """
    r = rosters.where(F.col("season") == season)
    if team_ids is None:
        fr_ids = franchises.select(F.col("team_id").alias("TEAM_ID")).distinct()
        r = r.join(fr_ids, "TEAM_ID", "left_semi")
    else:
        r = r.where(F.col("TEAM_ID").isin(list(team_ids)))
    r = r.select("PLAYER_ID", "season", "TEAM_ID")
    stamped = logs.where(F.col("season") == season).join(r, ["PLAYER_ID", "season"], "inner")
    abbr = franchises.select(F.col("team_id").alias("TEAM_ID"), F.col("abbreviation").alias("team_abbr"))
    return stamped.join(abbr, "TEAM_ID", "left").select(*LOG_COLUMNS, "TEAM_ID", "team_abbr")


def roster_gamelogs(spark: SparkSession, data_dir: str, season: str = "2025-26",
                    team_ids: list[int] | None = None) -> DataFrame:
    return roster_logs(read_table(spark, data_dir, "rosters"), read_table(spark, data_dir, "player_gamelogs"),
                       read_table(spark, data_dir, "franchises"), season, team_ids)


def write_gamelogs_by_team(spark: SparkSession, data_dir: str, season: str = "2025-26", combined: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Write a season's stamped logs combined or one folder per team; return what was written.

    Per-team output is ``partitionBy(season, team_abbr)``: a team without rows gets no folder
    and an empty season writes nothing.
    """
    logs = roster_gamelogs(spark, data_dir, season)
    if logs.isEmpty():
        return logs
    out_dir = out_dir or new_output_dir(spark, "gamelogs")
    tag = season.replace("-", "")
    if combined:
        path = f"{out_dir}/gamelogs_combined_{tag}"
        logs.write.mode("overwrite").parquet(path)
    else:
        path = f"{out_dir}/gamelogs_by_team_{tag}"
        logs.write.mode("overwrite").partitionBy("season", "team_abbr").parquet(path)
    return spark.read.schema(logs.schema).parquet(path).select(*logs.columns)


def save_player_gamelog(spark: SparkSession, data_dir: str, player_id: int | None = None, season: str = "2025-26",
                        out_dir: str | None = None) -> DataFrame:
    """Project one player's season log to the nine tracked columns and save it as CSV with a header.

    Without ``player_id`` the smallest player id that has a log that season is taken.
    """
    logs = read_table(spark, data_dir, "player_gamelogs").where(F.col("season") == season)
    if player_id is None:
        row = logs.agg(F.min("PLAYER_ID")).first()
        player_id = row[0]
    out = logs.where(F.col("PLAYER_ID") == F.lit(player_id)).select(*TRACKED)
    out_dir = out_dir or new_output_dir(spark, f"player_{player_id}_gamelog_{season.replace('-', '')}")
    write_csv(out, out_dir)
    return read_csv(spark, out_dir, out.schema)


def gamelog_team_mismatch(spark: SparkSession, data_dir: str, season: str = "2025-26") -> DataFrame:
    """Stamped logs whose roster team is not a side of the game (as after a trade)."""
    logs = roster_gamelogs(spark, data_dir, season)
    mp = parse_matchup(F.col("MATCHUP"))
    is_side = F.coalesce((F.col("team_abbr") == mp["home"]) | (F.col("team_abbr") == mp["away"]), F.lit(False))
    return logs.where(~(mp["parsed"] & is_side)).select(
        "PLAYER_ID", "TEAM_ID", "team_abbr", "GAME_DATE", "MATCHUP", mp["first"].alias("played_for")
    )
