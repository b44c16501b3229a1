"""Data-quality and profiling jobs over the feeds, the team tables and the master."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.dates import is_ambiguous, with_game_date
from courtline.functions.names import canonicalize, with_lookup
from courtline.functions.text import strip_ws
from courtline.operators import feed, games, profile, validate
from courtline.operators.clean import rule_counts
from courtline.plans.games import (
    SEASON_START,
    _team_name_values,
    build_master_games,
    prepared_box_games,
)
from courtline.session import new_output_dir
from courtline.sources.feed import feed_order
from courtline.sources.tables import read_table

FAMILIES = ["home_team_", "away_team_", "home_rest_", "away_rest_", "home_schedule_", "away_schedule_"]

# Tables whose all-null columns are reported next to the master.
PROFILED_TABLES = [
    "box_scores", "extra_games", "player_gamelogs", "rosters", "team_stats",
    "rest_stats", "schedule_rest", "referee_stats", "team_aliases",
]


def _t(spark, d, name):
    return read_table(spark, d, name)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(build_master_games(spark, data_dir))


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profile.empty_columns(_t(spark, data_dir, t), t) for t in PROFILED_TABLES]
    parts.append(profile.empty_columns(build_master_games(spark, data_dir), "master"))
    return reduce(DataFrame.unionByName, parts)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.join_coverage(build_master_games(spark, data_dir), FAMILIES)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and date range of both published outputs."""
    outputs = {"master": F.lit(True), "current": F.col("game_date") >= F.lit(SEASON_START).cast("date")}
    return profile.dataset_summary(build_master_games(spark, data_dir), outputs)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    box = rule_counts(prepared_box_games(spark, data_dir), "box")
    fd = feed.feed_rule_counts(_t(spark, data_dir, "extra_games"), _t(spark, data_dir, "team_aliases"))
    return box.unionByName(fd)


def top_team_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    eg = _t(spark, data_dir, "extra_games")
    canon = canonicalize(eg, ["home_team", "away_team"], _t(spark, data_dir, "team_aliases"))
    long = reduce(DataFrame.unionByName, [
        src.select(F.lit(stage).alias("stage"), F.lit(side).alias("side"), F.col(f"{side}_team").alias("name"))
        for stage, src in (("raw", eg), ("canonical", canon)) for side in ("home", "away")
    ])
    top = profile.top_values(long, ["stage", "side"], "name", k)
    return top.select("stage", "side", F.col("rank").cast("bigint").alias("rank"), "name", "n")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First feed rows and first distinct matchups, in delivery order.

    Both halves are top-n queries (``TakeOrderedAndProject``); the numbering window runs
    over those n rows only.
    """
    box = _t(spark, data_dir, "box_scores").withColumn("_ord", feed_order(F.col("source_file"), F.col("source_line")))
    cols = ["gameId", "matchup", "teamTricode", "points"]
    first_rows = box.select("_ord", *cols).orderBy("_ord", *cols).limit(n)
    rows = first_rows.withColumn("pos", F.row_number().over(Window.orderBy("_ord", *cols)))
    firsts = box.where(F.col("matchup").isNotNull()).groupBy("matchup").agg(
        F.min(F.struct("_ord", "gameId", "teamTricode", "points")).alias("f")
    ).select("matchup", "f.*").orderBy("_ord").limit(n)
    mrows = firsts.withColumn("pos", F.row_number().over(Window.orderBy("_ord")))
    sel = ["kind", F.col("pos").cast("bigint").alias("pos"), *cols]
    return rows.withColumn("kind", F.lit("row")).select(*sel).unionByName(
        mrows.withColumn("kind", F.lit("matchup")).select(*sel)
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = (
        _t(spark, data_dir, "box_scores").select(F.lit("box_scores").alias("source"), F.col("game_date").alias("raw"))
        .unionByName(_t(spark, data_dir, "extra_games").select(F.lit("extra_games").alias("source"), F.col("date").alias("raw")))
        .unionByName(_t(spark, data_dir, "player_gamelogs").select(F.lit("player_gamelogs").alias("source"),
                                                                    F.col("GAME_DATE").alias("raw")))
    )
    # Raw values repeat massively; count them first and label each distinct value once.
    counted = raw.groupBy("source", "raw").agg(F.count(F.lit(1)).alias("_n"))
    labelled = with_game_date(counted, "raw", "_d", label_col="fmt")
    return labelled.groupBy("source", "fmt").agg(
        F.sum("_n").alias("n"),
        F.sum(F.when(is_ambiguous(F.col("raw"), F.col("fmt")), F.col("_n")).otherwise(0)).alias("ambiguous"),
    )


def unmapped_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = _team_name_values(spark, data_dir).where(F.col("raw").isNotNull()).withColumn("name", strip_ws(F.col("raw")))
    looked = with_lookup(vals, "name", "_canon", _t(spark, data_dir, "team_aliases"), ignore_case=True)
    return looked.where(F.col("_canon").isNull()).groupBy("source", "name").agg(F.count(F.lit(1)).alias("n"))


def alias_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the alias dictionary: conflicting aliases, non-self canonicals, repeats."""
    a = _t(spark, data_dir, "team_aliases")
    key = F.lower(strip_ws(F.col("alias")))
    conflict = (
        a.groupBy(key.alias("value")).agg(F.count_distinct("canonical").alias("_k"), F.count(F.lit(1)).alias("n"))
        .where(F.col("_k") > 1).select(F.lit("conflict").alias("problem"), "value", "n")
    )
    selfmap = a.where(F.col("alias") == F.col("canonical")).select(F.col("canonical").alias("_c")).distinct()
    canon = a.groupBy(F.col("canonical").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    not_self = canon.join(selfmap, canon["value"] == selfmap["_c"], "left_anti").select(
        F.lit("not_self").alias("problem"), "value", "n"
    )
    repeat = (
        a.groupBy("alias", "canonical").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit("repeat").alias("problem"), F.col("alias").alias("value"), "n")
    )
    return conflict.unionByName(not_self).unionByName(repeat)


def validate_box_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag feed rows that break a rule, and return the flagged.

    All rows are written unchanged, with their ``reasons``, in one pass: to ``out_dir/status=passed`` or
    ``out_dir/status=quarantined``.
    """
    box = _t(spark, data_dir, "box_scores")
    flagged = validate.flag_box_rows(box, _t(spark, data_dir, "team_aliases"))
    flagged = flagged.withColumn("status", F.when(F.size("reasons") > 0, "quarantined").otherwise("passed"))
    out_dir = out_dir or new_output_dir(spark, "box_score_validation")
    flagged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return validate.invalid_box_rows(spark.read.schema(flagged.schema).parquet(out_dir).where("status = 'quarantined'"))


def reconstructed_score_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.reconstructed_score_mismatch(_t(spark, data_dir, "box_scores"))


def duplicate_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.duplicate_player_rows(_t(spark, data_dir, "box_scores"))


def _codes_with_sides(spark, data_dir):
    from courtline.sources.feed import tag_all_rows

    box = _t(spark, data_dir, "box_scores")
    tagged = tag_all_rows(box).withColumn("_ord", feed_order(F.col("source_file"), F.col("source_line")))
    rows = games.codes_with_sides(games.side_totals(tagged))
    return rows.where(F.col("home_team_code").isNotNull() & F.col("away_team_code").isNotNull())


def one_sided_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose rows do not cover exactly their two sides."""
    rows = _codes_with_sides(spark, data_dir)

    def rows_where(pred):
        return F.sum(F.when(F.coalesce(pred, F.lit(False)), F.col("n_rows")).otherwise(0))

    home = F.col("teamTricode") == F.col("home_team_code")
    away = F.col("teamTricode") == F.col("away_team_code")
    out = rows.groupBy("gameId", "home_team_code", "away_team_code").agg(
        rows_where(home).alias("home_rows"), rows_where(away).alias("away_rows"),
        rows_where(~home & ~away | F.col("teamTricode").isNull()).alias("other_rows"),
    )
    return out.where((F.col("home_rows") == 0) | (F.col("away_rows") == 0) | (F.col("other_rows") > 0))


def matchup_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose code is neither side of their game, grouped per (game, code)."""
    rows = _codes_with_sides(spark, data_dir)
    aliases = _t(spark, data_dir, "team_aliases")
    stray = rows.where(
        F.col("teamTricode").isNull()
        | ~(F.col("teamTricode") == F.col("home_team_code")) & ~(F.col("teamTricode") == F.col("away_team_code"))
    ).select(
        "gameId", "teamTricode", "home_team_code", "away_team_code", "n_rows",
        F.coalesce(F.col("pts"), F.lit(0)).cast("bigint").alias("points"),
    )
    looked = with_lookup(stray, "teamTricode", "_c", aliases, ignore_case=True)
    looked = with_lookup(looked, "home_team_code", "_h", aliases, ignore_case=True)
    looked = with_lookup(looked, "away_team_code", "_a", aliases, ignore_case=True)
    match = F.coalesce((F.col("_c") == F.col("_h")) | (F.col("_c") == F.col("_a")), F.lit(False))
    return looked.select("gameId", "teamTricode", "home_team_code", "away_team_code", "n_rows", "points",
                         match.alias("canonical_match"))


def team_dimension_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimensions against the franchise list: missing, unknown or repeated teams."""
    aliases = _t(spark, data_dir, "team_aliases")
    fr = _t(spark, data_dir, "franchises").select(F.col("full_name").alias("canonical")).distinct()
    parts = []
    for dim, col in (("team_stats", "team"), ("rest_stats", "team_name"), ("schedule_rest", "teams")):
        keys = canonicalize(_t(spark, data_dir, dim).select(F.col(col).alias("canonical")), ["canonical"], aliases)
        parts.append(keys.select(F.lit(dim).alias("dimension"), "canonical", F.lit(1).alias("_in"), F.lit(0).alias("_fr")))
        parts.append(fr.select(F.lit(dim).alias("dimension"), "canonical", F.lit(0).alias("_in"), F.lit(1).alias("_fr")))
    allrows = reduce(DataFrame.unionByName, parts)
    out = allrows.groupBy("dimension", "canonical").agg(
        F.sum("_in").cast("bigint").alias("n_rows"), (F.max("_fr") == 1).alias("known")
    )
    return out.where((F.col("n_rows") != 1) | ~F.col("known"))
