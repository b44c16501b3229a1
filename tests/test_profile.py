import datetime as dt

from pyspark.sql import functions as F

from courtline.operators import profile

JAN, MAY = dt.date(2025, 1, 1), dt.date(2024, 5, 1)


def _games(spark):
    # Made-up games with figures of the home side only.
    return spark.createDataFrame(
        [(JAN, "A", 1.0, None, None), (MAY, "B", float("nan"), None, 2), (None, "A", None, None, 3), (MAY, None, 4.0, None, 4)],
        "game_date date, home_team_code string, home_team_ppg double, home_team_gp long, away_team_gp long",
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nulls_and_nan_are_counted_per_column(spark):
    assert _rows(profile.null_profile(_games(spark))) == [
        ("away_team_gp", 1, 25.0), ("game_date", 1, 25.0), ("home_team_code", 1, 25.0), ("home_team_gp", 4, 100.0),
        ("home_team_ppg", 2, 50.0),
    ]
    assert _rows(profile.empty_columns(_games(spark), "games")) == [("games", "home_team_gp")]


def test_coverage_follows_the_first_figure_of_a_family(spark):
    games = _games(spark).replace(float("nan"), 5.0)
    assert _rows(profile.join_coverage(games, ["home_team_", "away_team_"])) == [("away_team_", 3, 4, 75.0, 1), ("home_team_", 3, 4, 75.0, 2)]
    assert profile.join_coverage(games.limit(0), ["home_team_"]).first().pct is None


def test_outputs_are_summed_up_together(spark):
    outputs = {"all": F.lit(True), "new": F.col("game_date") >= "2025-01-01", "none": F.lit(False)}
    got = {r.output: tuple(r)[1:] for r in profile.dataset_summary(_games(spark), outputs).collect()}
    assert got == {"all": (4, 5, MAY, JAN), "new": (1, 5, JAN, JAN), "none": (0, 5, None, None)}


def test_most_frequent_values_with_ties(spark):
    rows = spark.createDataFrame([("x", v) for v in "bbaac"] + [("x", None)] * 3, "side string, name string")
    assert _rows(profile.top_values(rows, ["side"], "name", 2).select("rank", "name", "n")) == [(1, "a", 2), (2, "b", 2)]
