import datetime as dt

import numpy as np

from courtline.operators.ratings import rest_day_counts, simple_rating_system, team_records

SCHEMA = ("gameId bigint, game_date date, season_year string, season_type string, home_team string, "
          "away_team string, home_score bigint, away_score bigint")


def _games(spark):
    d = dt.date
    # Made-up season: four teams, a repeated pairing, and a second, disconnected season.
    rows = [
        (1, d(2020, 1, 1), "s1", "regular", "A", "B", 100, 90),
        (2, d(2020, 1, 2), "s1", "regular", "B", "C", 95, 99),
        (3, d(2020, 1, 3), "s1", "regular", "C", "D", 80, 70),
        (4, d(2020, 1, 4), "s1", "regular", "D", "A", 101, 100),
        (5, d(2020, 1, 4), "s1", "regular", "A", "C", 110, 100),
        (6, d(2020, 1, 9), "s1", "regular", "A", "B", 90, 92),
        (7, d(2020, 1, 9), "s1", "playoff", "A", "B", 90, 92),
        (8, d(2020, 1, 1), "s2", "regular", "A", "B", 1, 2),
        (9, d(2020, 1, 1), "s2", "regular", "C", "D", 3, 2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_srs_fixed_point_by_iteration(spark):
    got = {(r.season_year, r.team): r for r in simple_rating_system(_games(spark)).collect()}
    assert {k[0] for k in got} == {"s1"}
    games = [(h, a, hs - as_) for _, _, s, t, h, a, hs, as_ in _games(spark).collect() if s == "s1" and t == "regular"]
    teams = sorted({t for g in games for t in g[:2]})
    opp = {t: [] for t in teams}
    margin = {t: [] for t in teams}
    for h, a, m in games:
        opp[h].append(a)
        opp[a].append(h)
        margin[h].append(m)
        margin[a].append(-m)
    r = {t: 0.0 for t in teams}
    for _ in range(20000):
        r = {t: np.mean(margin[t]) + np.mean([r[o] for o in opp[t]]) for t in teams}
        mean = np.mean(list(r.values()))
        r = {t: v - mean for t, v in r.items()}
    for t in teams:
        row = got[("s1", t)]
        assert abs(row.rating - r[t]) < 1e-6
        assert abs(row.avg_margin - np.mean(margin[t])) < 1e-9
        assert abs(row.sos - (row.rating - row.avg_margin)) < 1e-9
        assert row.games == len(margin[t])


def test_records_and_rest(spark):
    rec = {(r.season_year, r.season_type, r.team): r for r in team_records(_games(spark)).collect()}
    a = rec[("s1", "regular", "A")]
    assert (a.GP, a.W, a.L) == (4, 2, 2) and abs(a.PPG - 100.0) < 1e-9
    rest = {(r.season_year, r.team): r for r in rest_day_counts(_games(spark)).collect()}
    a = rest[("s1", "A")]
    # A plays on days 1, 4, 4 (same day), 9, 9 (regular and playoff, same day): gaps 3, 0, 5, 0.
    assert (a.total_games, a.same_day, a.two_days_rest, a.three_plus_rest, a.b2b) == (5, 2, 1, 1, 0)
