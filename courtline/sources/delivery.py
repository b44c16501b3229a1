"""Delivered CSV files read as typed tables.

Columns are found by the names in each file's header, so their order and further columns do not matter. Headers
may be written as on the statistics site (``3+ DAYS W%`` is ``three_plus_days_win_pct``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from courtline.sources.csv_records import FORMAT, has_line_breaks, read_records

#: Fields that mean a missing value, quoted or not.
NULL_TEXTS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"]

DIGITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]

#: Columns of every delivered source.
SOURCES = {
    "box_scores": """
        source_file string, source_line bigint, season_year string, game_date string, gameId bigint, matchup string, teamId bigint,
        teamCity string, teamName string, teamTricode string, personId bigint, personName string, position string, comment string,
        minutes string, fieldGoalsMade bigint, fieldGoalsAttempted bigint, threePointersMade bigint, threePointersAttempted bigint,
        freeThrowsMade bigint, freeThrowsAttempted bigint, reboundsTotal bigint, assists bigint, points bigint, plusMinusPoints bigint""",
    "extra_games": """
        id bigint, date string, season bigint, status string, period bigint, postseason boolean, home_team string, away_team string,
        home_score bigint, away_score bigint, updated_at timestamp_ntz""",
    "player_gamelogs": """
        PLAYER_ID bigint, season string, Game_ID string, GAME_DATE string, MATCHUP string, WL string, MIN bigint, PTS bigint, REB bigint,
        AST bigint, FG_PCT double, FG3_PCT double, FT_PCT double""",
    "team_stats": """
        rank double, team string, conf string, division string, gp bigint, ppg double, oppg double, pdiff double, pace double, oeff double,
        deff double, ediff double, sos double, rsos double, sar double, cons double, a4f double, w bigint, l bigint, win_pct double,
        ewin_pct double, pwin_pct double, ach double, strk bigint""",
    "rest_stats": "rank double, team_name string, opponent_today string, " + ", ".join(
        f"{group}_gp bigint, {group}_win_pct double, {group}_aed double"
        for group in ["four_in_five_b2b", "three_in_four_b2b", "b2b", "three_in_four", "one_day", "two_days", "three_plus_days"]
    ),
    "schedule_rest": """
        rank double, teams string, total_games bigint, five_in_seven bigint, three_in_four_b2b bigint, soft_b2b bigint, all_b2b bigint,
        total_b2b_on_the_road bigint, total_b2b_at_home bigint, three_in_four bigint, one_day_rest bigint, two_days_rest bigint,
        three_plus_days_rest bigint, rest_advantage bigint, rest_disadvantage bigint, both_teams_rested_or_no_rest bigint""",
}


def header_key(name: str) -> str:
    """What a header and its column have in common: words without case, signs and gaps, digits spelled out."""
    words = re.sub(r"\bw%", "win%", name.lower()).replace("%", "pct").replace("+", "plus")
    return re.sub(r"[^a-z]", "", re.sub(r"\d", lambda d: DIGITS[int(d[0])], words))


def typed(text: Column, kind: DataType) -> Column:
    """A field as a value of its column; null if it cannot be read as one. ``12.0`` is a whole number."""
    known = F.when(~text.isin(NULL_TEXTS), text)
    if kind.typeName() == "string":
        return known
    if kind.typeName() != "long":
        return known.try_cast(kind)
    number = known.try_cast("decimal(38,9)")
    return F.coalesce(known.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def read_delivered(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """One delivered CSV file, or folder of parts with one header, with the columns of ``schema``.

    A column is taken from the header of its very name, else from the first that says the same. One that the
    file lacks is null. Apart from missing values, texts stay as they are, with outer blanks and line breaks. Large files are
    read by many tasks, whether or not quoted fields hold line breaks. ``line_breaks=False`` saves the search for them.
    """
    line_breaks = line_breaks and has_line_breaks(spark, path)
    raw = spark.read.options(header=True, multiLine=line_breaks, **FORMAT).csv(path)
    headers = [name.removeprefix("﻿").strip() for name in raw.columns]
    keys = [header_key(name) for name in headers]
    fields = read_records(spark, path, len(headers)) if line_breaks else raw.toDF(*[f"c{i}" for i in range(len(headers))])

    def found(name: str) -> Column:
        if name in headers:
            return F.col(f"c{headers.index(name)}")
        return F.col(f"c{keys.index(header_key(name))}") if header_key(name) in keys else F.lit(None).cast("string")

    return fields.select(*[typed(found(f.name), f.dataType).alias(f.name) for f in schema])
