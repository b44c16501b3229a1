import datetime as dt

import pytest

from courtline.operators.model_input import FIGURES, learn_scales, outcomes_with_figures, scale
from courtline.plans.analytics import model_input_table

GAMES = "game_date date, home_team string, away_team string, home_score long, away_score long"


def test_scales_come_from_training_rows_and_gaps_become_average(spark):
    rows = [("train", 1.0, 5.0, None), ("train", 3.0, 5.0, None), ("train", None, 5.0, None), ("test", 4.0, 6.0, 1.0)]
    games = spark.createDataFrame(rows, "split string, varies double, same double, unknown double")
    scales = learn_scales(games.where("split = 'train'"), ["varies", "same", "unknown"])
    assert [tuple(r) for r in scales.collect()] == [("varies", 2.0, 1.0), ("same", 5.0, 0.0), ("unknown", None, 0.0)]
    assert [tuple(r)[1:] for r in scale(games, scales).collect()] == [(-1.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.0, 0.0, 0.0), (2.0, 0.0, 0.0)]


def test_outcomes_keep_unknown_teams_and_drop_unfinished_games(spark):
    # Made-up games; the second has no score but still ends the home side's rest.
    games = [(dt.date(2024, 12, 1), "A", None, 90, 95), (dt.date(2024, 12, 5), "A", "B", None, None), (dt.date(2025, 1, 1), "B", "A", 80, 70)]
    got = {r.home_team: r for r in outcomes_with_figures(spark.createDataFrame(games, GAMES), "2025-01-01").collect()}
    assert {k: (r.split, r.home_win, r.margin) for k, r in got.items()} == {"A": ("train", 0, -5), "B": ("test", 1, 10)}
    assert (got["B"].away_games, got["B"].away_avg_margin, got["B"].away_rest_days) == (1.0, -5.0, 27.0)
    assert got["A"].away_games is None


def test_written_table_is_finite_and_centred(spark, tiny, scratch):
    table = model_input_table(spark, tiny, out_dir=scratch).toPandas()
    assert len(table) and set(table.split) == {"train", "test"}
    assert table[FIGURES].abs().max().max() < 1e6 and not table[FIGURES].isna().any().any()
    scales = {r.figure: r for r in spark.read.parquet(f"{scratch}/scales").collect()}
    assert set(scales) == set(FIGURES)
    # Every game has a count of earlier ones, so no gap pulls the mean.
    train = table[table.split == "train"]
    assert train.home_games.mean() == pytest.approx(0, abs=1e-9) and train.home_games.std(ddof=0) == pytest.approx(1)
