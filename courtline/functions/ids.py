"""Stable surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import strip_ws


def game_key(game_date: Column, matchup: Column) -> Column:
    """``yyyy-MM-dd_<trimmed matchup>``: the text a log-derived game is identified by."""
    return F.concat(F.date_format(game_date, "yyyy-MM-dd"), F.lit("_"), strip_ws(matchup))


def surrogate_id(key: Column) -> Column:
    """60-bit id: the first 15 hex digits of the MD5 of the key, as an integer.

    The same key gives the same id in every process and run, unlike a salted hash.
    """
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")
