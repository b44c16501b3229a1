import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from courtline.operators import forecast
from courtline.plans.forecasts import learning_games

GAMES = "game_date date, home_team string, away_team string, home_score long, away_score long"


def test_forecasts_learn_from_form(spark):
    # Made-up seasons of ten teams: team 9 is far stronger than team 0, and home sides have a small edge.
    luck, rows = random.Random(5), []
    for year in (2021, 2022, 2023):
        pairs = [p for p in itertools.permutations(range(10), 2) for _ in range(2)]
        luck.shuffle(pairs)
        rows += [(dt.date(year, 10, 1) + dt.timedelta(k), f"T{h}", f"T{a}", round(102 + 3 * (h - a) + luck.gauss(0, 8)), 100)
                 for k, (h, a) in enumerate(pairs)]
    played = spark.createDataFrame(rows, GAMES)
    upcoming = spark.createDataFrame(
        [(dt.date(2024, 5, 1), "T9", "T0"), (dt.date(2024, 5, 1), "T0", "T9"), (None, "T1", None)],
        "game_date date, home_team string, away_team string",
    )
    past, features = learning_games(played, upcoming)
    assert past.count() == len(rows) and features.count() == len(rows) + 2  # a game without a date has no form
    errors = forecast.held_out_errors(past, "2023-07-01").first()
    assert errors.n_games == 180
    assert errors.win_error < 0.8 * errors.constant_win_error
    assert errors.margin_error < 0.7 * errors.constant_margin_error
    told = {r.home_team: r for r in forecast.fit(past).predict(features.where("game_date = '2024-05-01'")).collect()}
    assert told["T9"].home_win_probability > 0.7 > 0.3 > told["T0"].home_win_probability
    assert told["T9"].predicted_margin > 10 > -10 > told["T0"].predicted_margin

    judged = forecast.backtest(past)
    by_season = {r.season: r for r in forecast.season_errors(past, judged).collect()}
    assert {s: r.n_games for s, r in by_season.items()} == {2022: 180, 2023: 180}
    assert all(r.win_error < r.constant_win_error and r.margin_error < r.constant_margin_error for r in by_season.values())
    # Results of a day or later change no prediction of that day.
    changed, _ = learning_games(played.withColumn("home_score", F.expr("if(game_date < '2023-11-01', home_score, 0)")), upcoming)
    early = "game_date <= '2023-11-01'"

    def told_before(predictions):
        rows = predictions.where(early).select(*forecast.GAME, "home_win_probability", "predicted_margin").collect()
        return sorted((*map(str, r[:3]), round(r[3], 9), round(r[4], 9)) for r in rows)

    assert told_before(forecast.backtest(changed)) == told_before(judged)
