"""Chance and margin of a home win, learned from both sides' form before the day of each game.

Form says nothing about a team's first games of a season or an unknown team. Figures are therefore drawn
towards zero by the number of games behind them, and such a game gets about the average outcome.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.form import pregame_form, season_start_year
from courtline.session import new_output_dir

#: A side's figures count half once it has played so many games.
HALF_KNOWN = 8

#: Days of rest beyond which more rest makes no difference.
RESTED = 4

#: Strength of the belief that form does not matter, as a number of games. More games outweigh it.
DOUBT = 500

#: Gaps between the sides in margin, recent margin and rest; all zero says nothing about a game.
N_FEATURES = 3

GAME = ["game_date", "home_team", "away_team"]


@dataclass
class Forecaster:
    win: LogisticRegressionModel
    margin: LinearRegressionModel

    def predict(self, games: DataFrame) -> DataFrame:
        """Add ``home_win_probability`` and ``predicted_margin`` to games with ``features``."""
        scored = self.margin.transform(self.win.transform(games))
        return scored.withColumn("home_win_probability", vector_to_array("_chances")[1]).drop("_raw", "_chances", "_wins")


def with_features(games: DataFrame) -> DataFrame:
    """One row per dated (game_date, home_team, away_team) with ``features`` from earlier days of its season."""
    def known(side: str, figure: str) -> Column:
        played = F.coalesce(F.col(f"{side}_games"), F.lit(0))
        return F.coalesce(F.col(f"{side}_{figure}"), F.lit(0.0)) * played / (played + HALF_KNOWN)

    def rest(side: str) -> Column:
        return F.least(F.coalesce(F.col(f"{side}_rest_days"), F.lit(RESTED)), F.lit(RESTED))

    gaps = [known("home", f) - known("away", f) for f in ("avg_margin", "recent_margin")]
    features = F.array(*[g.cast("double") for g in (*gaps, rest("home") - rest("away"))])
    return pregame_form(games.where("game_date is not null")).select(*GAME, array_to_vector(features).alias("features"))


def reloaded(model, spark: SparkSession):
    """The fitted model, saved and loaded again, which drops its training summary.

    The summary holds the session, and cannot be sent to tasks once the session has observed a table.
    """
    path = new_output_dir(spark, "model")
    model.save(path)
    return type(model).load(path)


def fit(past: DataFrame) -> Forecaster:
    """Learn from games with ``features``, ``home_win`` (0 or 1) and ``margin``."""
    doubt = DOUBT / max(past.count(), 1)
    # A quarter, as the log-likelihood of an even chance is so much flatter than a square.
    win = LogisticRegression(labelCol="home_win", regParam=doubt / 4, maxIter=30, predictionCol="_wins",
                             probabilityCol="_chances", rawPredictionCol="_raw")
    margin = LinearRegression(labelCol="margin", regParam=doubt, solver="normal", predictionCol="predicted_margin")
    return Forecaster(*[reloaded(m.fit(past), past.sparkSession) for m in (win, margin)])


def _error(guess: Column, truth: str, name: str) -> Column:
    return F.avg((guess - F.col(truth)) ** 2).alias(name)


def held_out_errors(past: DataFrame, start: str) -> DataFrame:
    """Mean squared errors on the twelve months from ``start`` of what was learned before.

    One row: number of judged games, and the errors of chance and margin, each beside that of always guessing the
    average of the earlier games.
    """
    first = F.lit(start).cast("date")
    train = past.where(F.col("game_date") < first)
    judged = fit(train).predict(past.where((F.col("game_date") >= first) & (F.col("game_date") < F.add_months(first, 12))))
    share, mean = train.agg(F.avg("home_win"), F.avg("margin")).first()

    return judged.agg(
        F.count("*").alias("n_games"),
        _error(F.col("home_win_probability"), "home_win", "win_error"), _error(F.lit(share), "home_win", "constant_win_error"),
        _error(F.col("predicted_margin"), "margin", "margin_error"), _error(F.lit(mean), "margin", "constant_margin_error"),
    )


def backtest(past: DataFrame) -> DataFrame:
    """Every game but those of the first season, predicted by what was learned from all earlier seasons.

    ``past`` is as for ``fit``. Models are fitted one season after the other; there are as many as seasons.
    """
    past = past.withColumn("season", season_start_year(F.col("game_date")).cast("bigint"))
    _, *seasons = sorted(r.season for r in past.select("season").distinct().collect()) or [None]
    judged = [fit(past.where(F.col("season") < s)).predict(past.where(F.col("season") == s)) for s in seasons]
    return reduce(DataFrame.unionByName, judged or [
        past.limit(0).withColumns({c: F.lit(None).cast("double") for c in ("home_win_probability", "predicted_margin")})
    ])


def season_errors(past: DataFrame, judged: DataFrame) -> DataFrame:
    """Per season of ``backtest``, the errors of chance and margin beside those of the averages of all earlier seasons."""
    earlier = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)  # over one row a season
    constants = past.groupBy(season_start_year(F.col("game_date")).cast("bigint").alias("season")).agg(
        F.count("*").alias("n"), F.sum("home_win").alias("wins"), F.sum("margin").alias("margins")
    ).select("season", *[(F.sum(c).over(earlier) / F.sum("n").over(earlier)).alias(f"_{c}") for c in ("wins", "margins")])
    return judged.join(constants, "season").groupBy("season").agg(
        F.count("*").alias("n_games"),
        _error(F.col("home_win_probability"), "home_win", "win_error"), _error(F.col("_wins"), "home_win", "constant_win_error"),
        _error(F.col("predicted_margin"), "margin", "margin_error"), _error(F.col("_margins"), "margin", "constant_margin_error"),
    )
