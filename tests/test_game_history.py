import datetime as dt

from courtline.operators.feed import add_to_history, read_game_history

FEED = ("id long, updated_at timestamp_ntz, date string, season long, status string, period long, postseason boolean, "
        "home_team string, away_team string, home_score long, away_score long")


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def version(game, hour, status, score=None):
    return game, at(hour), "2024-01-01", 2023, status, 1, None, "A", "B", score, score


# Made-up feed versions of two games.
VERSIONS = [version(1, 1, "live"), version(1, 2, "Live"), version(1, 3, "live"), version(1, 5, "live"), version(1, 9, "final", 7), version(2, 4, None)]
STATES = [(1, 1, at(1), at(2), "live"), (1, 2, at(2), at(3), "Live"), (1, 3, at(3), at(9), "live"), (1, 4, at(9), None, "final"), (2, 1, at(4), None, None)]


def test_any_order_and_portions_give_the_same_history(spark, scratch):
    for n, (order, size) in enumerate([(VERSIONS, 6), (VERSIONS[::-1], 2), ([VERSIONS[i] for i in (3, 0, 4, 5, 1, 2)], 3)]):
        for start in [*range(0, 6, size), 0]:  # the first portion comes twice
            add_to_history(spark.createDataFrame(order[start:start + size] * 2, FEED), f"{scratch}/{n}")
        history = read_game_history(spark, f"{scratch}/{n}").select("id", "state_no", "valid_from", "valid_to", "status")
        assert sorted(tuple(r) for r in history.collect()) == STATES
