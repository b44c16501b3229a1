"""The box-score feed: its delivered files, their order and their regular/playoff tag."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Delivered box-score files in delivery order, with the season type each one carries.
FEED_FILES: list[tuple[str, str]] = [
    ("regular_season_box_scores_2010_2024_part_1.csv", "regular"),
    ("regular_season_box_scores_2010_2024_part_2.csv", "regular"),
    ("regular_season_box_scores_2010_2024_part_3.csv", "regular"),
    ("play_off_box_scores_2010_2024.csv", "playoff"),
]
REGULAR_PARTS = [f for f, t in FEED_FILES if t == "regular"]

# Feed order is (file rank, line); it is packed into one long as rank * 2^40 + line.
_LINE_BITS = 40


def file_rank(source_file: Column) -> Column:
    """1..4 for the delivered files in delivery order, 9 for any other file."""
    expr = F.lit(9)
    for rank, (name, _) in reversed(list(enumerate(FEED_FILES, start=1))):
        expr = F.when(source_file == name, F.lit(rank)).otherwise(expr)
    return expr


def season_type_of(source_file: Column) -> Column:
    """'regular' or 'playoff' by delivered file; null for other files."""
    expr = F.lit(None).cast("string")
    for name, tag in FEED_FILES:
        expr = F.when(source_file == name, F.lit(tag)).otherwise(expr)
    return expr


def feed_order(source_file: Column, source_line: Column) -> Column:
    """A long that sorts rows in delivery order: file rank first, then line number."""
    rank = F.coalesce(file_rank(source_file), F.lit(len(FEED_FILES)))  # files not known yet come last
    return F.shiftleft(rank.cast("bigint"), _LINE_BITS) + source_line.cast("bigint")


def tag_feed_rows(box: DataFrame) -> DataFrame:
    """Rows of the four delivered files with ``season_type`` added; other files are not read.

    One scan with a pushed-down ``IN`` filter and a ``CASE`` tag: at scale this reads the
    table once instead of once per file.
    """
    names = [f for f, _ in FEED_FILES]
    return box.where(F.col("source_file").isin(names)).withColumn(
        "season_type", season_type_of(F.col("source_file"))
    )


def tag_all_rows(box: DataFrame) -> DataFrame:
    """All rows with ``season_type``: 'playoff' for the playoff file, 'regular' for any other."""
    return box.withColumn("season_type", F.coalesce(season_type_of(F.col("source_file")), F.lit("regular")))


def require_any_part(box: DataFrame, names: list[str]) -> None:
    """Fail when none of the named files delivered a row (stops at the first row found)."""
    if box.where(F.col("source_file").isin(names)).limit(1).count() == 0:
        raise FileNotFoundError(f"none of the box-score files is present: {', '.join(names)}")
