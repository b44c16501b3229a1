import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtline.operators import games as G
from courtline.operators.clean import clean_games
from courtline.operators.documents import parse_spaced
from courtline.operators.history import append_new_reports, complete_documents, read_history
from courtline.sources.sinks import add_changes, read_current, read_version
from courtline.streaming import jobs


def _key(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_complete_documents(spark):
    # Made-up pages: doc 1 complete, doc 2 missing its page 2, doc 3 without any footer.
    pages = spark.createDataFrame(
        [(1, "u", 1, "x\nPage 1 of 2"), (1, "u", 2, "y\nPage 2 of 2"), (2, "u", 1, "x\nPage 1 of 2"), (3, "u", 1, "z")],
        "doc_id bigint, report_url string, page_no int, text string",
    )
    assert {r.doc_id for r in complete_documents(pages).collect()} == {1, 3}
    assert {r.doc_id for r in complete_documents(pages, unfooted_complete=False).collect()} == {1}


def test_history_split_runs_and_replay(spark, tiny, scratch):
    pages = spark.read.parquet(f"{tiny}/report_text.parquet")
    docs = sorted(r.doc_id for r in pages.select("doc_id").distinct().collect())
    half = set(docs[: len(docs) // 2])
    path = os.path.join(scratch, "hist")
    append_new_reports(spark, pages.where(F.col("doc_id").isin(list(half))), path)
    # A run that stopped after writing entries but before its ledger leaves nothing visible.
    parse_spaced(pages).write.parquet(f"{path}/entries/run=99999999999999999999")
    append_new_reports(spark, pages, path)
    append_new_reports(spark, pages, path)
    cols = ["doc_id", "entry_no", "game", "team", "player_name", "status", "reason"]
    assert _key(read_history(spark, path), cols) == _key(parse_spaced(pages), cols)


def test_change_log_keeps_the_newest_row_of_a_key(spark, scratch):
    path, schema = os.path.join(scratch, "log"), "id long, t long, v string"
    first = spark.createDataFrame([(1, 5, "x"), (2, 1, "y")], schema)
    second = spark.createDataFrame([(1, 3, "old"), (2, 2, "new")], schema)
    assert read_current(spark, path, schema, ["id"], [F.col("t")]).count() == 0
    for rows in (first, second, second):
        add_changes(rows, path, ["id"], [F.col("t")])
    assert _key(read_current(spark, path, schema, ["id"], [F.col("t")]), ["id", "t", "v"]) == [(1, 5, "x"), (2, 2, "new")]


def _split(table_path, out_dir, parts):
    t = pq.read_table(table_path)
    n = t.num_rows
    os.makedirs(out_dir, exist_ok=True)
    # Reverse order of arrival: later rows of the feed arrive first.
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(out_dir, f"part-{parts - i:03d}.parquet"))
    return t.schema


def test_days_and_games_follow_late_rows_restarts_and_new_checkpoints(spark, tiny, scratch):
    landed, later = os.path.join(scratch, "landed"), os.path.join(scratch, "later")
    _split(f"{tiny}/box_scores.parquet", later, 3)
    os.makedirs(landed)
    box = spark.read.parquet(f"{tiny}/box_scores.parquet")
    aliases = spark.read.parquet(f"{tiny}/team_aliases.parquet")
    sink = os.path.join(scratch, "sink")
    games = G.box_scores_to_games(box, aliases, keep_order=True)
    totals = clean_games(G.prepare_games_frame(games, aliases), [F.col("_ord")]).groupBy("game_date").agg(
        F.count("*").alias("n_games"), F.sum(F.col("home_score") + F.col("away_score")).alias("points")
    )

    def run(checkpoint):
        return jobs.daily_totals(spark, landed, box.schema, aliases, sink, os.path.join(scratch, checkpoint), 1)

    for name in ("part-003.parquet", "part-001.parquet"):
        shutil.copy(os.path.join(later, name), landed)
    run("first")
    shutil.copy(os.path.join(later, "part-002.parquet"), landed)
    columns = ["game_date", "n_games", "points"]
    expected = _key(totals, columns)
    assert _key(run("first"), columns) == expected
    # A new checkpoint reads all files again, in one sink with what was counted before.
    assert _key(run("second"), columns) == expected
    versions = read_current(spark, f"{sink}/games", jobs.GAME_VERSIONS, ["gameId"], [F.col(jobs.ROWS_SEEN)])
    current = versions.where("home_team_code is not null")
    assert _texts(current, G.GAME_COLUMNS) == _texts(games, G.GAME_COLUMNS)


def _texts(df, columns):
    return sorted(repr(tuple(r)) for r in df.select(*columns).collect())


def test_feed_upsert_takes_new_rows_from_a_new_checkpoint(spark, scratch):
    # Made-up feed rows.
    schema = "id long, updated_at timestamp_ntz, status string"
    landed, sink = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")

    def land(*rows):
        feed = spark.createDataFrame([(i, datetime(2025, 1, day), status) for i, day, status in rows], schema)
        feed.coalesce(1).write.mode("append").parquet(landed)
        return feed.schema

    def run(checkpoint, types):
        out = jobs.feed_upsert(spark, landed, types, sink, os.path.join(scratch, checkpoint), 1)
        return {r.id: r.status for r in out.collect()}

    types = land((1, 5, "Final"), (2, 1, "2nd Qtr"))
    assert run("a", types) == {1: "Final", 2: "2nd Qtr"}
    land((1, 4, "late and older"), (2, 2, "Final"))
    assert run("a", types) == {1: "Final", 2: "Final"}
    land((3, 1, "Final"))
    assert run("b", types) == {1: "Final", 2: "Final", 3: "Final"}


def test_reports_in_batches_equal_the_batch_parser(spark, scratch):
    # Made-up reports: 1 comes in two runs, 2 never gets its last page, 3 has no footer, 4 is older than 1.
    schema = "doc_id bigint, report_url string, page_no int, text string"
    url = "/Injury-Report_2025-01-{:02d}_05PM.pdf"
    pages = [
        (1, url.format(9), 2, "Doe, Sam Out Knee\nPage 2 of 2"),
        (2, url.format(3), 1, "RED FOXES\nRoe, Kim Out Back\nPage 1 of 2"),
        (3, url.format(4), 1, "RED FOXES\nPoe, Lee Out Foot"),
        (1, url.format(9), 1, "RED FOXES\nPoe, Lee Available Foot\nPage 1 of 2"),
        (4, url.format(2), 1, "RED FOXES\nDoe, Sam Probable Knee\nPage 1 of 1"),
    ]
    landed, sink, checkpoint = (os.path.join(scratch, n) for n in ("pages", "sink", "checkpoint"))
    whole = spark.createDataFrame(pages, schema)

    def run(rows, ended):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landed)
        return jobs.latest_player_status(spark, landed, whole.schema, sink, checkpoint, 1, ended)

    assert run(pages[:3], False).count() == 0
    status = {r.player_name: (r.doc_id, r.status, r.team) for r in run(pages[3:], True).collect()}
    assert status == {
        "Doe, Sam": (1, "Out", "RED FOXES"), "Poe, Lee": (1, "Available", "RED FOXES"), "Roe, Kim": (2, "Out", "RED FOXES"),
    }
    columns = ["doc_id", "entry_no", "team", "player_name", "status", "reason"]
    assert _key(read_history(spark, f"{sink}/history"), columns) == _key(parse_spaced(whole), columns)
    assert read_version(spark, f"{sink}/waiting", schema).count() == 0
