import datetime as dt
import math
import random

from courtline.operators.team_history import team_history

GAMES = ("gameId long, game_date date, home_team string, away_team string, home_team_code string, away_team_code string, "
         "home_score long, away_score long")
BOX = ("gameId long, teamTricode string, reboundsTotal long, assists long, fieldGoalsMade long, fieldGoalsAttempted long, "
       "threePointersMade long, threePointersAttempted long, freeThrowsMade long, freeThrowsAttempted long")


def plain_history(games, box):
    """The same figures, game by game."""
    sides = [(day, own, other, code, i, mine, theirs) for i, day, h, a, hc, ac, hs, as_ in games
             for own, other, code, mine, theirs in ((h, a, hc, hs, as_), (a, h, ac, as_, hs))]

    def season(day):
        return day.year - (day.month < 7)

    def earlier(team, day):
        return [s for s in sides if s[1] == team and s[0] < day and season(s[0]) == season(day)]

    def share(team, day):
        past = earlier(team, day)
        return sum(s[5] > s[6] for s in past) / len(past)

    found = {}
    for day, team in {(s[0], s[1]) for s in sides if s[1]}:
        past = earlier(team, day)
        n = len(past)
        if not n:
            found[team, day] = (0, 0, 0) + (None,) * 9
            continue
        rows = [b for s in past for b in box if b[0] == s[4] and b[1] == s[3]]
        shots = []
        for made, tried in ((4, 5), (6, 7), (8, 9)):
            both = [(b[made], b[tried]) for b in rows if None not in (b[made], b[tried])]
            total = sum(t for _, t in both)
            shots.append(sum(m for m, _ in both) / total if total else None)
        wins = sum(s[5] > s[6] for s in past)
        found[team, day] = (
            n, wins, sum(s[5] < s[6] for s in past), wins / n, sum(s[5] for s in past) / n, sum(s[6] for s in past) / n,
            sum(share(s[2], day) for s in past) / n, *shots, sum(b[2] or 0 for b in rows) / n, sum(b[3] or 0 for b in rows) / n,
        )
    return found


def alike(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9)


def test_history_equals_a_count_game_by_game(spark):
    # Made-up games of five teams around the turn of a season: several a day, draws, one team against itself.
    rnd = random.Random(5)
    games = []
    for i in range(70):
        home, away = rnd.sample("ABCDE", 2)
        day = dt.date(2023, 6, 15) + dt.timedelta(rnd.randrange(40))
        games.append((i, day, home, away, home.lower(), away.lower(), rnd.randint(80, 84), rnd.randint(80, 84)))
    games += [(70, dt.date(2023, 7, 20), "A", "A", "a", "a", 90, 80), (71, dt.date(2023, 7, 21), "A", "B", "x", "b", 90, 80)]

    def line(game, code):
        return game, code, *[rnd.choice([None, 0, 1, 2, 3]) for _ in range(8)]

    box = [line(g[0], c) for g in games for c in (*g[4:6], g[4], "z", None) if c != "x"]
    box += box[:20]
    got = team_history(spark.createDataFrame(games, GAMES), spark.createDataFrame(box, BOX)).collect()
    expected = plain_history(games, box)
    assert len(got) == len(expected)
    for r in got:
        assert all(map(alike, tuple(r)[2:], expected[r.team, r.game_date])), (r, expected[r.team, r.game_date])


def test_no_games_have_no_history(spark):
    assert team_history(spark.createDataFrame([], GAMES), spark.createDataFrame([], BOX)).count() == 0
