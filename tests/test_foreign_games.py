import datetime as dt

import pytest

from courtline.operators.foreign import find_game_columns, foreign_games


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([("AAA", "Alpha"), ("Alpha", "Alpha"), ("BBB", "Beta")], "alias string, canonical string")


def test_columns_are_found_by_any_known_name():
    found = find_game_columns(["id", "Away", "match_date", "HOME", "pts_away", "home_pts", "home_team_name"])
    assert found == {"home_team": "HOME", "away_team": "Away", "home_score": "home_pts", "away_score": "pts_away", "game_date": "match_date"}
    assert find_game_columns(["date", "game_date", "home", "away", "home_score", "away_score"])["game_date"] == "game_date"
    with pytest.raises(ValueError, match="away_score, game_date"):
        find_game_columns(["id", "home", "away", "home_score"])


def test_games_are_cleaned_and_read_with_the_given_date_format(spark, aliases):
    # Made-up results; only the first and the fifth row are good games that no smaller id repeats.
    rows = [
        (2, " aaa", "BBB", "3/4/2021", "90", 80), (3, "Alpha", "bbb", "3/4/2021", "91", 80), (4, "AAA", "BBB", "2021-04-05", "90", 80),
        (5, "AAA", "BBB", "4/4/2021", "x", 80), (6, None, "Gamma", "13/4/2021", "0", 95), (7, None, "Gamma", "13/4/2021", "1", 95),
        (8, "AAA", "BBB", "5/4/2021", "0", 0), (9, "AAA", "BBB", "6/4/2021", "201", 80), (None, "AAA", "BBB", "3/4/2021", "1", 2),
    ]
    table = spark.createDataFrame(rows, "id long, home string, away string, `match.date` string, pts_home string, away_pts int")
    want = [(2, dt.date(2021, 4, 3), "Alpha", "Beta", 90, 80, "regular"), (6, dt.date(2021, 4, 13), None, "Gamma", 0, 95, "regular")]
    assert sorted(tuple(r) for r in foreign_games(table, aliases, ["d/M/yyyy"]).collect()) == want
    shuffled = table.select("away_pts", "`match.date`", "away", "id", "pts_home", "home").withColumnRenamed("home", "team_home")
    assert sorted(tuple(r) for r in foreign_games(shuffled, aliases, ["d/M/yyyy"]).collect()) == want
    usual = {r.id: r.game_date for r in foreign_games(table, aliases).collect()}
    assert usual == {2: dt.date(2021, 3, 4), 4: dt.date(2021, 4, 5), 6: dt.date(2021, 4, 13)}
