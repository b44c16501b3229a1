"""The streaming jobs themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.functions.dates import with_game_date
from courtline.operators import documents as D
from courtline.operators import games as G
from courtline.operators.clean import clean_games
from courtline.operators.standings import standings
from courtline.operators.history import append_new_reports, complete_documents, read_history, recorded_documents
from courtline.operators.joins import last_per_key
from courtline.sources.feed import feed_order, tag_all_rows
from courtline.sources.sinks import add_changes, last_version, read_changes, read_current, read_log, read_version, write_version
from courtline.streaming.common import run_batches

#: Versions of a game, or of a day's totals: the one that has seen the most feed rows is the newest.
ROWS_SEEN = "rows_seen"

GAME_VERSIONS = (
    "gameId bigint, rows_seen bigint, day date, game_date string, season_year string, home_team string, away_team string, "
    "home_team_code string, away_team_code string, home_score bigint, away_score bigint, season_type string, "
    "matchup string, _ord bigint"
)
DAY_VERSIONS = "game_date date, n_games bigint, points bigint, rows_seen bigint"
STATUS_VERSIONS = (
    "player_name string, doc_id bigint, report_time timestamp_ntz, game string, team string, status string, reason string, "
    "entry_no bigint"
)

FEED_STATES = "day date, id bigint, updated_at timestamp_ntz, status string, home_score bigint, away_score bigint"
DAY_TOTALS = "day date, n_games bigint, points bigint"


def feed_upsert(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current version of every feed game as change rows stream in.

    Each batch adds its newest version per id to the sink. Among all of them the greatest ``updated_at`` wins,
    so a late older version never replaces a newer one and a repeated row changes nothing.
    """
    newest = [F.col("updated_at")]
    run_batches(spark, source, schema, lambda batch, _: add_changes(batch.where("id is not null"), sink, ["id"], newest),
                checkpoint, max_files_per_trigger)
    return read_current(spark, sink, schema, ["id"], newest)


def box_games_rollup(spark: SparkSession, source: str, schema: StructType, aliases: DataFrame, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, changed: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Roll box-score rows up to games as they arrive, late rows included.

    ``sink/totals`` holds one row per game, team code and landed file. A file that is read again, in a repeated
    batch or from a new checkpoint, gives the same rows, which count once. Landed files must not change. Each batch
    rebuilds the games that it has rows of and adds them to ``sink/games``, then hands their ids to ``changed``.
    A game whose sides can no longer be told is added without sides, and is left out of the result.
    """
    totals = f"{sink}/totals"

    def handle(batch: DataFrame, _: int) -> None:
        tagged = tag_all_rows(batch).withColumn("_ord", feed_order(F.col("source_file"), F.col("source_line")))
        parts = G.side_totals(tagged, "landed_file").persist()
        parts.write.mode("append").parquet(totals)
        ids = parts.select("gameId").distinct()
        low, high = parts.agg(F.min("gameId"), F.max("gameId")).first()
        if low is not None:
            # The range lets the scan skip files that hold other games only.
            known = read_log(spark, totals, parts.schema).where(F.col("gameId").between(low, high))
            once = known.join(ids, "gameId", "left_semi").dropDuplicates(["gameId", "teamTricode", "landed_file"])
            per_code = G.sum_totals(once)
            games = with_game_date(G.games_from_code_totals(per_code, aliases, keep_order=True), "game_date", "day")
            versions = per_code.groupBy("gameId").agg(F.sum("n_rows").alias(ROWS_SEEN)).join(games, "gameId", "left")
            # One version stays for each day on which a game ever stood, for those who keep totals of days.
            columns = spark.createDataFrame([], GAME_VERSIONS).columns
            add_changes(versions.select(*columns), f"{sink}/games", ["gameId", "day"], [F.col(ROWS_SEEN)])
            if changed:
                changed(ids)
        parts.unpersist()

    run_batches(spark, source, schema, handle, checkpoint, max_files_per_trigger,
                ["*", F.col("_metadata.file_path").alias("landed_file")])
    current = read_current(spark, f"{sink}/games", GAME_VERSIONS, ["gameId"], [F.col(ROWS_SEEN)])
    return current.where("home_team_code is not null").select(*G.GAME_COLUMNS, "_ord")


def daily_totals(spark: SparkSession, source: str, schema: StructType, aliases: DataFrame, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day: cleaned games and their total points, revised with every batch.

    A batch works out anew the days on which one of its games stands or ever stood, and adds them to ``sink/days``.
    """
    def revise(ids: DataFrame) -> None:
        log = read_changes(spark, f"{sink}/games", GAME_VERSIONS)
        days = log.join(ids, "gameId", "left_semi").select("day").where("day is not null").distinct()
        stood = log.join(days, "day", "left_semi").select("day", "gameId").distinct()
        games = last_per_key(log.join(stood, "gameId", "left_semi"), ["gameId"], [F.col(ROWS_SEEN)])
        seen = stood.join(games.select("gameId", ROWS_SEEN), "gameId").groupBy("day").agg(F.sum(ROWS_SEEN).alias(ROWS_SEEN))
        prepared = G.prepare_games_frame(games.where("home_team_code is not null").drop("day", ROWS_SEEN), aliases)
        sums = clean_games(prepared, [F.col("_ord")]).groupBy("game_date").agg(
            F.count(F.lit(1)).alias("n_games"), F.sum(F.col("home_score") + F.col("away_score")).alias("points")
        )
        revised = seen.withColumnRenamed("day", "game_date").join(sums, "game_date", "left").fillna(0, ["n_games", "points"])
        add_changes(revised.select("game_date", "n_games", "points", ROWS_SEEN), f"{sink}/days", ["game_date"], [F.col(ROWS_SEEN)])

    box_games_rollup(spark, source, schema, aliases, sink, checkpoint, max_files_per_trigger, revise)
    current = read_current(spark, f"{sink}/days", DAY_VERSIONS, ["game_date"], [F.col(ROWS_SEEN)])
    return current.where("n_games > 0").drop(ROWS_SEEN)


def report_entries(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, ended: bool = True,
                   publish: Callable[[DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Parse injury reports as their pages arrive; a report is parsed once it is complete.

    A report is complete when its pages 1 to k are there and the footer says k pages. Only pages of incomplete
    reports are held back, in ``sink/waiting``. When the input has ended, they are parsed as they are; pass
    ``ended=False`` if a later run brings more pages. ``publish`` gets new entries and their pages, maybe repeatedly.
    """
    waiting, history, made = f"{sink}/waiting", f"{sink}/history", []

    def record(pages: DataFrame, complete: DataFrame) -> None:
        append_new_reports(spark, pages, history, complete, publish and (lambda entries: publish(entries, pages)))
        write_version(pages.join(recorded_documents(spark, history), "doc_id", "left_anti"), waiting, made=made)

    def handle(batch: DataFrame, _: int) -> None:
        pages = read_version(spark, waiting, schema).unionByName(batch).dropDuplicates(["doc_id", "page_no"])
        record(pages, complete_documents(pages, unfooted_complete=False))

    run_batches(spark, source, schema, handle, checkpoint, max_files_per_trigger)
    if ended:
        left = read_version(spark, waiting, schema)
        record(left, left.select("doc_id").distinct())
    return read_history(spark, history)


def latest_player_status(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, ended: bool = True) -> DataFrame:
    """Each player's newest status, kept current in ``sink/status`` by every batch; older reports arriving late lose."""
    status = f"{sink}/status"

    def publish(entries: DataFrame, pages: DataFrame) -> None:
        add_changes(D.timed_entries(entries, pages), status, ["player_name"], D.status_order())

    report_entries(spark, source, schema, sink, checkpoint, max_files_per_trigger, ended, publish)
    return read_current(spark, status, STATUS_VERSIONS, ["player_name"], D.status_order()).select(*D.STATUS_COLUMNS)


def feed_standings(spark: SparkSession, source: str, schema: StructType, aliases: DataFrame, franchises: DataFrame, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the league table current as results and corrections stream in, in any order.

    Each batch adds its newest version of every game to ``sink/games`` and replaces the table in ``sink/table``.
    The table is worked out from the newest versions alone, so a correction takes back what it corrects. Readers
    get the last whole table.
    """
    newest, made = [F.col("updated_at")], []

    def handle(batch: DataFrame, _: int) -> None:
        add_changes(batch.where("id is not null"), f"{sink}/games", ["id"], newest)
        table = standings(read_current(spark, f"{sink}/games", schema, ["id"], newest), aliases, franchises)
        write_version(table, f"{sink}/table", made=made)

    run_batches(spark, source, schema, handle, checkpoint, max_files_per_trigger)
    columns = standings(spark.createDataFrame([], schema), aliases, franchises).schema
    return read_version(spark, f"{sink}/table", columns)


def _sum_of_days(states: DataFrame) -> DataFrame:
    """Finished games and their points for each day that has any."""
    scores = [F.col("home_score"), F.col("away_score")]
    counted = (F.col("status") == "Final") & scores[0].between(0, 200) & scores[1].between(0, 200) & (scores[0] + scores[1] > 0)
    return states.where(counted).groupBy("day").agg(F.count(F.lit(1)).alias("n_games"), F.sum(scores[0] + scores[1]).alias("points"))


def closing_day_totals(spark: SparkSession, source: str, schema: StructType, folder: str, lateness: str = "2 days",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Finished games and their points per day of ``updated_at``, where old days close and are let go.

    A day closes once a row has come whose time lies more than ``lateness`` past the day's end. In ``folder``:

    - ``open`` holds the newest version of each game for every open day, and nothing else;
    - ``days`` gets the totals of a day when it closes;
    - ``late`` gets rows of days that an earlier batch closed, and rows without a time. They change no total;
    - ``checkpoint`` is the stream's own. Each batch starts from the state before it and writes under its own
      number, so a repeated one replaces what it wrote.

    The result has closed and open days, those without a finished game left out.
    """
    made: list[int] = []

    def closed(seen) -> Column:
        end = F.date_add("day", 1).cast("timestamp_ntz") + F.expr(f"interval {lateness}")
        return F.lit(False) if seen is None else F.lit(seen.isoformat()).cast("timestamp_ntz") > end

    def put(rows: DataFrame, name: str, number: int) -> None:
        if not rows.isEmpty():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={number}")

    def handle(batch: DataFrame, number: int) -> None:
        held = read_version(spark, f"{folder}/open", FEED_STATES, before=number)
        rows = batch.withColumn("day", F.to_date("updated_at"))
        late = closed(held.agg(F.max("updated_at")).first()[0]) | F.col("day").isNull()
        put(rows.where(late).drop("day"), "late", number)
        states = last_per_key(held.unionByName(rows.where(~late).select(*held.columns)), ["day", "id"], [F.col("updated_at")]).persist()
        ended = closed(states.agg(F.max("updated_at")).first()[0])
        put(_sum_of_days(states.where(ended)), "days", number)
        write_version(states.where(~ended), f"{folder}/open", number, made)
        states.unpersist()

    run_batches(spark, source, schema, handle, f"{folder}/checkpoint", max_files_per_trigger)
    return read_day_totals(spark, folder)


def read_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of closed and open days as of the last finished batch, also while ``closing_day_totals`` runs."""
    last = last_version(spark, f"{folder}/open")
    done = read_log(spark, f"{folder}/days", DAY_TOTALS + ", batch bigint").where(F.col("batch") <= F.lit(last)).drop("batch")
    still_open = spark.createDataFrame([], FEED_STATES) if last is None else spark.read.schema(FEED_STATES).parquet(f"{folder}/open/v={last}")
    return done.unionByName(_sum_of_days(still_open))
