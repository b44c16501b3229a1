import os
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from courtline.operators.standings import standings
from courtline.sources import sinks
from courtline.sources.sinks import add_changes, read_changes, read_current, read_version
from courtline.streaming import jobs

FEED = "id long, updated_at timestamp_ntz, status string, home_score long, away_score long"


def land(spark, landed, rows, schema=FEED):
    """Made-up feed rows as one more landed file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landed)


def at(day, hour=12):
    return datetime(2025, 1, 1, hour) + timedelta(days=day - 1)


def days(df):
    return {r.day.day: (r.n_games, r.points) for r in df.collect()}


def test_days_close_and_late_rows_change_nothing(spark, scratch):
    landed, folder = f"{scratch}/feed", f"{scratch}/work"
    types = spark.createDataFrame([], FEED).schema

    def run():
        return days(jobs.closing_day_totals(spark, landed, types, folder, max_files_per_trigger=1))

    land(spark, landed, [(1, at(1), "2nd Qtr", 50, 40), (1, at(1, 14), "Final", 100, 90), (2, at(1), "Final", 80, 70), (2, at(1), "Final", 80, 70),
                         (3, at(2), "Final", 0, 0), (4, at(2), "Final", None, 90), (5, at(2), "final", 90, 80)])
    assert run() == {1: (2, 340)}
    # Exactly two days after the end of day 1 it is still open; a correction on a later day counts there too.
    land(spark, landed, [(1, at(4, 0), "Final", 101, 90), (2, at(1, 15), "Final", 81, 70), (2, at(1, 13), "Final", 1, 1)])
    assert run() == {1: (2, 341), 4: (1, 191)}
    land(spark, landed, [(6, at(4, 1), "Final", 60, 50)])
    assert run() == {1: (2, 341), 4: (2, 301)}
    assert {r.day for r in read_version(spark, f"{folder}/open", jobs.FEED_STATES).collect()} == {date(2025, 1, 2), date(2025, 1, 4)}
    land(spark, landed, [(7, at(1, 20), "Final", 99, 98), (8, at(2), "Final", 70, 60), (9, None, "Final", 70, 60)])
    expected = {1: (2, 341), 2: (1, 130), 4: (2, 301)}
    assert run() == expected
    assert {r.id for r in spark.read.schema(FEED).parquet(f"{folder}/late/batch=3").collect()} == {7, 9}
    # A stop after a batch has written, but before the stream has noted that, repeats the batch.
    for name in ("3", ".3.crc"):
        os.remove(f"{folder}/checkpoint/commits/{name}")
    assert run() == expected == days(jobs.read_day_totals(spark, folder))


def test_what_is_held_stays_bounded(spark, scratch):
    landed, folder = f"{scratch}/feed", f"{scratch}/work"
    types = spark.createDataFrame([], FEED).schema
    for day in range(1, 13):
        land(spark, landed, [(day * 10 + k, at(day, k), "Final", 90, 80) for k in range(5)])
    got = jobs.closing_day_totals(spark, landed, types, folder, max_files_per_trigger=1)
    assert days(got) == {day: (5, 850) for day in range(1, 13)}
    assert read_version(spark, f"{folder}/open", jobs.FEED_STATES).count() <= 4 * 5
    assert len(os.listdir(f"{folder}/open")) == 2


def test_a_summed_up_log_reads_like_the_whole_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MANY_FILES", 6)
    rng, path, schema, newest = random.Random(1), f"{scratch}/log", "id long, t long, v string", {}
    for _ in range(30):
        rows = [(rng.randrange(5), rng.randrange(99), "made up") for _ in range(4)]
        for i, t, _ in rows:
            newest[i] = max(newest.get(i, 0), t)
        before = read_current(spark, path, schema, ["id"], [F.col("t")])
        had = before.count()
        add_changes(spark.createDataFrame(rows, schema).coalesce(1), path, ["id"], [F.col("t")])
        assert before.count() == had  # a reader that began earlier keeps its files
        assert {r.id: r.t for r in read_current(spark, path, schema, ["id"], [F.col("t")]).collect()} == newest
    assert read_changes(spark, path, schema).count() < 60
    # A base whose writer stopped midway is not read.
    os.makedirs(f"{path}/base=999")
    assert {r.id: r.t for r in read_current(spark, path, schema, ["id"], [F.col("t")]).collect()} == newest


def test_standings_follow_corrections_in_any_order(spark, scratch):
    schema = "id long, season long, status string, postseason boolean, home_team string, away_team string, home_score long, away_score long, updated_at timestamp_ntz"
    franchises = spark.createDataFrame([(1, "Red Foxes", "East"), (2, "Blue Owls", "East"), (3, "Old Crows", "West"), (9, "Red Foxes", "West")],
                                       "team_id long, full_name string, conference string")
    aliases = spark.createDataFrame([("RF", "Red Foxes")], "alias string, canonical string")
    versions = [
        (1, 2024, "Final", None, " rf", "Blue Owls", 90, 80, at(1)), (1, 2024, "Final", False, "RF", "Blue Owls", 80, 90, at(2)),
        (2, 2024, "Final", False, "Old Crows", "Red Foxes", 70, 75, at(1)), (3, 2024, "Final", True, "Old Crows", "Red Foxes", 70, 75, at(1)),
        (4, 2024, "Final", False, "Blue Owls", "Unknown", 100, 100, at(1)), (5, 2024, "3rd Qtr", False, "Blue Owls", "RF", 9, 8, at(1)),
        (6, None, "Final", False, "Blue Owls", "RF", 90, 80, at(1)), (7, 2025, "Final", False, "RF", "RF", 60, 50, at(3)),
    ]
    expected = {
        (2024, "Red Foxes", "East", 2, 1, 1, -5, 1), (2024, "Blue Owls", "East", 2, 1, 0, 10, 1), (2024, "Old Crows", "West", 1, 0, 1, -5, 1),
        (2025, "Red Foxes", "East", 2, 1, 1, 0, 1),
    }
    random.Random(2).shuffle(versions)
    types = spark.createDataFrame([], schema).schema
    for row in versions:
        land(spark, f"{scratch}/feed", [row, row], schema)
    got = jobs.feed_standings(spark, f"{scratch}/feed", types, aliases, franchises, f"{scratch}/sink", f"{scratch}/checkpoint", 3)
    assert set(map(tuple, got.collect())) == expected
    assert len(os.listdir(f"{scratch}/sink/table")) == 2
    assert standings(spark.createDataFrame([], types), aliases, franchises).count() == 0
