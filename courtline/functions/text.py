"""Small text expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date tokens that mean "missing" in the feeds (written by pandas/NumPy exports).
NULL_TOKENS = ["nan", "None", "NaT", ""]


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, newlines) from both ends; ``trim`` only strips spaces."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_token(c: Column) -> Column:
    """Strip white space and surrounding double quotes; null tokens and empty become null."""
    t = F.regexp_replace(c, r'^[\s"]+|[\s"]+$', "")
    return F.when(t.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)
