import datetime as dt

import pytest

from courtline.operators import validate
from courtline.operators.form import attach_latest_before, pregame_form
from courtline.operators.players import season_stats, team_stints
from courtline.operators.validate import duplicate_player_rows, flag_box_rows, invalid_box_rows, valid_box_rows
from courtline.plans import analytics

PLAYOFF = "play_off_box_scores_2010_2024.csv"


def day(month, number, year=2024):
    return dt.date(year, month, number)


def test_form_sees_earlier_days_of_the_season_only(spark):
    # Made-up games of teams A, B and C.
    rows = [
        (day(6, 30), "A", "B", 200, 0), (day(10, 1), "A", "B", 100, 90), (day(10, 1), "C", "A", 90, 95),
        (day(10, 5), "B", "A", None, None), (day(12, 1), "A", "C", 80, 100), (day(12, 9), "A", None, 1, 2),
    ]
    games = spark.createDataFrame(rows, "game_date date, home_team string, away_team string, home_score long, away_score long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in pregame_form(games).collect()}
    none = (0, None, None, None, None)
    assert len(got) == len(rows)
    assert got[day(10, 1), "A", "B"] == none + none  # the last season and the same day don't count
    assert got[day(10, 5), "B", "A"] == (1, 0.0, -10.0, -10.0, 4, 2, 1.0, 7.5, 7.5, 4)
    assert got[day(12, 1), "A", "C"] == (2, 1.0, 7.5, None, 57, 1, 0.0, -5.0, None, 61)
    assert got[day(12, 9), "A", None] == (3, 2 / 3, -5 / 3, -20.0, 8) + (None,) * 5


def test_figures_are_those_published_last_before_the_day(spark):
    games = spark.createDataFrame(
        [(1, day(11, 3), "Alpha", "Beta"), (2, day(11, 4), "Alpha", None), (3, day(11, 2), "Alpha", "Beta")],
        "id long, game_date date, home_team string, away_team string",
    )
    figures = spark.createDataFrame(
        [("AAA", dt.datetime(2024, 11, 2, 9), 1, 1, 5), ("alpha", dt.datetime(2024, 11, 2, 9), 2, 2, 6),
         ("AAA", dt.datetime(2024, 11, 2, 9), 2, 3, 7), ("Alpha", dt.datetime(2024, 11, 3), 3, 1, None)],
        "team string, snapshot_at timestamp_ntz, page_id long, row_no long, w long",
    )
    aliases = spark.createDataFrame([("AAA", "Alpha"), ("Alpha", "Alpha")], "alias string, canonical string")
    got = {r.id: (r.home_snapshot_at, r.home_team_w, r.away_team_w) for r in attach_latest_before(games, figures, aliases, ["w"]).collect()}
    assert got == {1: (dt.datetime(2024, 11, 2, 9), 6, None), 2: (dt.datetime(2024, 11, 3), None, None), 3: (None, None, None)}


def test_player_averages_count_a_delivery_once(spark):
    # Made-up box-score lines; line 1 came twice, line 3 was not played.
    line1 = ("a.csv", 1, "2023-24", 7, 1, "Doe", "30:30", 10, None, 4, 4, 8, 1, None, 2, 2)
    rows = [line1, line1, ("a.csv", 2, "2023-24", 8, 1, "Doe", "10:00", 5, 3, 1, 0, 2, 1, 4, 0, 0),
            ("a.csv", 3, "2023-24", 9, 1, "Doe", None, 5, 3, 1, 0, 2, 1, 4, 0, 0),
            (PLAYOFF, 1, "2023-24", 10, 1, "Doe", "1:00", None, 0, 0, 0, 0, 0, 0, 0, 0)]
    box = spark.createDataFrame(rows, "source_file string, source_line long, season_year string, gameId long, personId long, "
                                "personName string, minutes string, points long, reboundsTotal long, assists long, "
                                "fieldGoalsMade long, fieldGoalsAttempted long, threePointersMade long, "
                                "threePointersAttempted long, freeThrowsMade long, freeThrowsAttempted long")
    got = {r.season_type: tuple(r)[3:] for r in season_stats(box).collect()}
    assert got["regular"] == ("Doe", 2, pytest.approx(20.25), 7.5, 1.5, 2.5, 0.4, 0.25, 1.0)
    assert got["playoff"] == ("Doe", 1, 1.0, 0.0, 0.0, 0.0, None, None, None)


def test_stints_end_when_a_player_appears_for_another_team(spark):
    seen = [(1, day(1, 1), "B"), (1, day(1, 1), "B"), (1, day(5, 1), "B"), (1, day(5, 1), "A"), (1, day(6, 1), "B"), (1, None, "C"),
            (1, day(7, 1), None), (2, day(1, 1), "C")]
    got = team_stints(spark.createDataFrame(seen[::-1], "player_id long, day date, team string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 1, "B", day(1, 1), day(1, 1), 1), (1, 2, "A", day(5, 1), day(5, 1), 1), (1, 3, "B", day(5, 1), day(6, 1), 2),
        (2, 1, "C", day(1, 1), day(1, 1), 1),
    ]


def test_broken_rows_are_numbered_and_the_rest_passes(spark):
    good = ("a.csv", 1, 1, 1, "2024-01-02", "AAA @ BBB", "AAA", 5)
    bad = ("a.csv", 2, None, 1, "junk", "?", "ZZZ", 101)
    again = ("a.csv", 3, 1, 1, "2024-01-02", "AAA @ BBB", "AAA", 5)
    box = spark.createDataFrame([good, good, again, bad, bad], "source_file string, source_line long, gameId long, personId long, "
                                "game_date string, matchup string, teamTricode string, points long")
    flagged = flag_box_rows(box, spark.createDataFrame([("AAA", "Alpha")], "alias string, canonical string"))
    reasons = ["null_game_id", "unknown_team_code", "bad_date", "points_over_100", "unparsed_matchup"]
    assert sorted(tuple(r) for r in invalid_box_rows(flagged).collect()) == [("a.csv", 2, n, None, 1, reasons) for n in (1, 2)]
    assert sorted(tuple(r) for r in valid_box_rows(flagged, box.columns).collect()) == [good, good, again]
    assert [tuple(r) for r in duplicate_player_rows(box).collect()] == [(1, 1, 3, 2)]


def test_models_predict_each_game_once(spark, tiny):
    got = analytics.home_win_model(spark, tiny)
    assert got.count() == got.select("game_date", "home_team", "away_team").distinct().count() > 0


def test_repeated_players_are_sought_by_more_tasks_in_larger_feeds(spark, monkeypatch):
    monkeypatch.setattr(validate, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).selectExpr("id % 2000 AS gameId", "id % 2000 + 7 AS personId", "'made_up.csv' AS source_file", "id % 2500 AS source_line")
    found = duplicate_player_rows(rows)
    assert found.rdd.getNumPartitions() == 31
    assert sorted(map(tuple, found.collect())) == [(i, i + 7, 2, 2) for i in range(1000)]
