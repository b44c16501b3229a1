import os

from pyspark.sql import Observation

from courtline.plans import games


def _without(tiny, scratch, *names):
    """A data folder with links to all tables but the named ones."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for table in os.listdir(tiny):
        if table.removesuffix(".parquet") not in names:
            os.symlink(os.path.join(tiny, table), os.path.join(folder, table))
    return folder


def test_published_master_without_schedule_table(spark, tiny, scratch):
    out = os.path.join(scratch, "out")
    master = games.publish_master_games(spark, _without(tiny, scratch, "schedule_rest"), out)
    written = spark.read.parquet(f"{out}/master")
    assert written.count() == master.count() > 0
    assert any(c.startswith("home_rest_") for c in written.columns)
    assert not any("_schedule_" in c for c in written.columns)
    season = spark.read.parquet(f"{out}/current_season")
    assert season.count() == written.where("game_date >= '2025-01-01'").count() > 0


def test_season_without_games_is_not_published(spark, tiny, scratch):
    out = os.path.join(scratch, "out")
    games.publish_master_games(spark, _without(tiny, scratch, "team_stats", "rest_stats", "schedule_rest"), out, cutoff="2090-01-01")
    assert os.listdir(out) == ["master"]


def test_cleaning_reports_its_row_counts(spark, tiny):
    before, after = Observation("before"), Observation("after")
    kept = len(games.clean_games(spark, tiny, before, after).collect())
    assert after.get["n_rows"] == kept
    assert before.get["n_rows"] == games.prepared_box_games(spark, tiny).count() > kept
