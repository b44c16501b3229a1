"""Row- and game-level checks of the raw box-score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.functions.matchups import parse_matchup
from courtline.functions.names import with_lookup
from courtline.operators.games import REQUIRED_BOX_COLUMNS, require_columns

# Row rules of the feed, in reporting order.
ROW_RULES = [
    "null_game_id", "null_team_code", "unknown_team_code", "bad_date",
    "null_points", "negative_points", "points_over_100", "unparsed_matchup",
]

#: Rows that one task sorts, some 500 bytes of memory each.
ROWS_PER_TASK = 500_000


def flag_box_rows(box: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every feed row with the list of rules it breaks, empty for clean rows; checked in the scan."""
    require_columns(box, REQUIRED_BOX_COLUMNS)
    known = with_lookup(box, "teamTricode", "_known", aliases, ignore_case=False)
    known = with_game_date(known, "game_date", "_parsed_date")
    checks = [
        F.col("gameId").isNull(),
        F.col("teamTricode").isNull(),
        F.col("teamTricode").isNotNull() & F.col("_known").isNull(),
        F.col("_parsed_date").isNull(),
        F.col("points").isNull(),
        F.col("points") < 0,
        F.col("points") > 100,
        ~parse_matchup(F.col("matchup"))["parsed"],
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in zip(ROW_RULES, checks)]),
        lambda x: x.isNotNull(),
    )
    return known.withColumn("reasons", reasons).drop("_known", "_parsed_date")


def invalid_box_rows(flagged: DataFrame) -> DataFrame:
    """One row per broken feed row, copies numbered 1..n by ``rn``.

    Only broken rows are shuffled, and copies of a line are counted before they are.
    """
    line = ["source_file", "source_line", "gameId", "personId", "reasons"]
    bad = flagged.where(F.size("reasons") > 0).groupBy(*line).agg(F.count(F.lit(1)).alias("_n"))
    return bad.withColumn("rn", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n")))).select(
        "source_file", "source_line", "rn", "gameId", "personId", "reasons"
    )


def valid_box_rows(flagged: DataFrame, cols: list[str]) -> DataFrame:
    """The rows breaking no rule, unchanged."""
    return flagged.where(F.size("reasons") == 0).select(*cols)


def reconstructed_score_mismatch(box: DataFrame) -> DataFrame:
    """Per (gameId, code): summed points against points rebuilt from made shots, when they differ."""
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    per = box.where(F.col("gameId").isNotNull() & F.col("teamTricode").isNotNull()).groupBy("gameId", "teamTricode").agg(
        F.sum("points").alias("points"),
        (2 * F.sum(z("fieldGoalsMade")) + F.sum(z("threePointersMade")) + F.sum(z("freeThrowsMade"))).alias("rebuilt"),
        F.count_if(F.col("points").isNull()).alias("null_points"),
    )
    return per.where(~F.col("points").eqNullSafe(F.col("rebuilt")))


def duplicate_player_rows(box: DataFrame) -> DataFrame:
    """Players listed more than once in a game, with how many distinct rows the copies form.

    A row is told by its file and line: rows that share both are one delivery, repeated. Nearly every player stands in a
    game once, so counting before the shuffle would save nothing and fill memory. Rows are counted first, which Parquet
    does by its footers, and dealt to as many tasks as they need.
    """
    player = ["gameId", "personId"]
    rows = box.where(F.col("gameId").isNotNull() & F.col("personId").isNotNull()).select(*player, "source_file", "source_line")
    rows = rows.repartition(1 + box.count() // ROWS_PER_TASK, *player)
    repeated = rows.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy(*player))).where("n_rows > 1")
    return repeated.groupBy(*player, "n_rows").agg(F.count_distinct(F.struct("source_file", "source_line")).alias("n_distinct"))
