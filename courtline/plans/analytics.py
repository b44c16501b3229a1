"""Season analytics, approximate statistics and outcome models built on the cleaned games."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.functions.matchups import parse_matchup
from courtline.functions.names import canonicalize
from courtline.operators import form, model_input, players, ratings
from courtline.operators.forecast import reloaded
from courtline.operators.clean import DEDUPE_KEYS
from courtline.operators.team_history import team_history
from courtline.plans.documents import TEAM_STATS_HEADERS, team_stats_rows
from courtline.plans.games import append_extra_games, clean_box_games, dedupe_cross_source_games
from courtline.session import new_output_dir, shared_dir
from courtline.sources.tables import read_table

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def team_records_from_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.team_records(clean_box_games(spark, data_dir))


def schedule_rest_from_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rest_day_counts(clean_box_games(spark, data_dir))


def simple_rating_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.simple_rating_system(clean_box_games(spark, data_dir))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season averages and shooting percentages of every player."""
    return players.season_stats(read_table(spark, data_dir, "box_scores"))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which team every player really played for and when, from box scores and player logs together."""
    teams = read_table(spark, data_dir, "franchises").select(F.col("team_id").alias("teamId"), F.col("full_name").alias("team"))
    box = read_table(spark, data_dir, "box_scores").select(F.col("personId").alias("player_id"), "teamId", F.col("game_date").alias("_date"))
    logs = read_table(spark, data_dir, "player_gamelogs")
    own = parse_matchup(F.col("MATCHUP"))["first"]  # logs are written from the player's side
    logs = logs.select(F.col("PLAYER_ID").alias("player_id"), own.alias("team"), F.col("GAME_DATE").alias("_date")).distinct()
    logs = canonicalize(logs, ["team"], read_table(spark, data_dir, "team_aliases"))
    seen = box.distinct().join(teams, "teamId").drop("teamId").unionByName(logs)
    return players.team_stints(with_game_date(seen, "_date", "day"))


def pregame_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record, margins and rest of both sides as known before the day of each game."""
    return form.pregame_form(dedupe_cross_source_games(spark, data_dir))


def join_team_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feed games with the team figures published last before their day."""
    games = append_extra_games(spark, data_dir).select("id", "game_date", "home_team", "away_team", "home_score", "away_score")
    columns = [name for name, _ in TEAM_STATS_HEADERS.values() if name not in ("rank", "team")]
    return form.attach_latest_before(games, team_stats_rows(spark, data_dir), read_table(spark, data_dir, "team_aliases"), columns)


def team_stats_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every team's season figures as they stood before each day on which it plays; written as a table and returned."""
    history = team_history(clean_box_games(spark, data_dir), read_table(spark, data_dir, "box_scores"))
    out_dir = out_dir or new_output_dir(spark, "team_stats_history")
    history.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(history.schema).parquet(out_dir)


def approx_distinct_players_by_season(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per season (relative std. error ``rsd``)."""
    box = read_table(spark, data_dir, "box_scores")
    return box.where(F.col("season_year").isNotNull()).groupBy("season_year").agg(
        F.approx_count_distinct("personId", rsd).alias("players")
    )


def approx_points_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of total game points per season type (rank error about 1/accuracy)."""
    g = clean_box_games(spark, data_dir).withColumn("total", F.col("home_score") + F.col("away_score"))
    qs = g.groupBy("season_type").agg(F.percentile_approx("total", QUANTILES, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
    return qs.select("season_type", F.explode(pairs).alias("p")).select(
        "season_type", F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value")
    )


def approx_top_team_codes(spark: SparkSession, data_dir: str, share: float = 0.045) -> DataFrame:
    """Team codes holding at least ``share`` of a season's coded rows, with their row counts.

    Counts per (season, code) come from a partial aggregation and are exact, which is
    within any stated error; the per-season total is a window over those few counts.
    """
    box = read_table(spark, data_dir, "box_scores")
    counts = box.where(F.col("season_year").isNotNull() & F.col("teamTricode").isNotNull()).groupBy(
        "season_year", "teamTricode"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("season_year"))
    return counts.withColumn("_total", total).where(F.col("n_rows") >= F.lit(share) * F.col("_total")).select(
        "season_year", "teamTricode", "n_rows"
    )


def model_input_table(spark: SparkSession, data_dir: str, test_from: str = "2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Results with both sides' scaled form before each game, to train a network on.

    ``out_dir/games`` holds the table, in a folder for training and one for testing. ``out_dir/scales`` holds each figure's
    mean and deviation over the training games; ``operators.model_input.scale`` brings upcoming games to the same scale.
    """
    shared_dir(spark)
    known = model_input.outcomes_with_figures(dedupe_cross_source_games(spark, data_dir), test_from).checkpoint()
    out_dir = out_dir or new_output_dir(spark, "model_input")
    model_input.learn_scales(known.where("split = 'train'"), model_input.FIGURES).write.mode("overwrite").parquet(f"{out_dir}/scales")
    scaled = model_input.scale(known, spark.read.schema(model_input.SCALE_SCHEMA).parquet(f"{out_dir}/scales"))
    scaled.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/games")
    return spark.read.schema(scaled.schema).parquet(f"{out_dir}/games").select(*scaled.columns)


def _model_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """One row per game with what was known of both sides before its day, and the names of these figures.

    These are each side's form and the team figures published last before the day, so no figure holds the game's own result.
    """
    games = dedupe_cross_source_games(spark, data_dir)
    columns = [name for name, _ in TEAM_STATS_HEADERS.values() if name not in ("rank", "team")]
    dated = form.attach_latest_before(games, team_stats_rows(spark, data_dir), read_table(spark, data_dir, "team_aliases"), columns)
    known = dated.join(form.pregame_form(games), DEDUPE_KEYS)
    numeric = [c for c, t in known.dtypes
               if t in ("double", "bigint", "int") and c.startswith(("home_", "away_"))
               and c not in ("home_score", "away_score")]
    return known, numeric


def _fit_predict(spark: SparkSession, data_dir: str, label: Column, kind: str, test_from: str, out_dir: str | None) -> DataFrame:
    games, feats = _model_frame(spark, data_dir)
    data = games.withColumn("label", label).withColumn(
        "split", F.when(F.col("game_date") >= F.lit(test_from).cast("date"), "test").otherwise("train")
    ).withColumns({c: F.col(c).cast("double") for c in feats})
    # Fitting makes several passes; checkpoint the features to the shared folder once so
    # the joins are not recomputed per pass (and lineage stays short).
    shared_dir(spark)
    data = data.checkpoint(eager=True)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    # Figures that were never published before a training game teach nothing and have no mean to fill gaps with.
    average, *seen = train.agg(F.avg("label"), *[F.count(c) for c in feats]).first()
    feats = [c for c, n in zip(feats, seen, strict=True) if n]
    imputed = [f"_i_{c}" for c in feats]
    model = LogisticRegression(maxIter=50, regParam=0.01) if kind == "win" else LinearRegression(maxIter=50, regParam=0.1)
    pipe = Pipeline(stages=[
        Imputer(inputCols=feats, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        model,
    ])
    scored = reloaded(pipe.fit(train), spark).transform(data)
    guess = vector_to_array("probability")[1] if kind == "win" else F.col("prediction")
    scored = scored.withColumn("_guess", guess)
    held_out = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    held_out.agg(
        F.count("*").alias("n_games"), F.avg((F.col("_guess") - F.col("label")) ** 2).alias("error"),
        F.avg((F.lit(average) - F.col("label")) ** 2).alias("constant_error"),
    ).write.mode("overwrite").parquet(f"{out_dir or new_output_dir(spark, f'{kind}_model')}/held_out_errors")
    keys = ["gameId", "game_date", "home_team", "away_team", "split"]
    if kind == "win":
        return scored.select(*keys, F.col("label").cast("boolean").alias("home_win"), F.col("_guess").alias("p_home_win"),
                             (F.col("prediction") == 1.0).alias("predicted_home_win"))
    return scored.select(*keys, F.col("label").alias("margin"), F.col("_guess").alias("predicted_margin"))


def home_win_model(spark: SparkSession, data_dir: str, test_from: str = "2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Logistic model of a home win from what was known of both sides before the game.

    Games from ``test_from`` on are held out and scored, like every other game. ``out_dir/held_out_errors`` has their
    mean squared error beside that of always guessing the average of the training games.
    """
    label = F.when(F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
                   (F.col("home_score") > F.col("away_score")).cast("double"))
    return _fit_predict(spark, data_dir, label, "win", test_from, out_dir)


def margin_model(spark: SparkSession, data_dir: str, test_from: str = "2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Linear model of the home margin, with the inputs, held-out games and errors of ``home_win_model``."""
    label = (F.col("home_score") - F.col("away_score")).cast("double")
    return _fit_predict(spark, data_dir, label, "margin", test_from, out_dir)
