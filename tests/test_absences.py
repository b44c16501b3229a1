import datetime as dt

from courtline.operators.absences import missing_points


def test_points_of_absent_players_come_from_earlier_days(spark):
    # Made-up reports, players and games.
    day = dt.date(2025, 1, 5)
    reports = spark.createDataFrame([("Foxes", day, 1), ("Jays", day, 1), ("Foxes", day + dt.timedelta(2), 2), ("Owls", day, 3)],
                                    "_team string, _day date, doc_id long")
    entries = spark.createDataFrame([
        ("Foxes", 1, "O'Neil-Roe III, Zoé", "Out"), ("Foxes", 1, "ONeilRoe III,Zoé", "Out"), ("Foxes", 1, "Poe, Ed", "Doubtful"),
        ("Foxes", 1, "Poe Ed", "Out"), ("Foxes", 1, "Twin, Al", "Out"), ("Foxes", 1, "Twin, Al", "Out"), ("Jays", 1, "New, Bo", "Out"),
        ("Foxes", 2, "ONeilRoeIII, ZOÉ", "Out"), ("Foxes", 2, "Poe, Ed", "Out"), ("Foxes", 9, "Poe, Ed", "Out"),
        ("Owls", 3, "Poe, Ed", "Available"),
    ], "_team string, doc_id long, player_name string, status string")
    rosters = spark.createDataFrame([(1, "Zoé O'Neil-Roe III"), (1, "Zoé O'Neil-Roe III"), (2, "Ed Poe"), (3, "Al Twin"), (4, "AL TWIN"),
                                     (5, "Bo New")], "PLAYER_ID long, PLAYER string")
    games = spark.createDataFrame([(1, day - dt.timedelta(1), 10), (1, day - dt.timedelta(2), 20), (1, day - dt.timedelta(3), None),
                                   (1, day, 60), (2, day, 7), (2, day + dt.timedelta(2), 90)], "player_id long, day date, points long")
    got = {(r._team, r._day): (r.points_out, r.unknown_out) for r in missing_points(reports, entries, rosters, games).collect()}
    assert got == {
        ("Foxes", day): (15.0, 3), ("Jays", day): (0.0, 0), ("Foxes", day + dt.timedelta(2)): (37.0, 0), ("Owls", day): (0.0, 0),
    }
