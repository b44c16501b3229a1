"""Attaching per-team dimension tables to games, once per side.

Each dimension (team stats, rest-day splits, schedule rest counts) is keyed by a team
spelling. The key is canonicalised, every other column that is neither excluded nor null
in all rows is prefixed per side, and the games are left-joined twice on the canonical
name. Unmatched sides keep nulls; a team listed n times multiplies its games by n.

The dimensions are snapshots of one row per team. The joins carry no hint: Spark broadcasts a
dimension that is below its size limit, and shuffles a larger one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.names import canonicalize


@dataclass(frozen=True)
class Family:
    """How one dimension attaches: its key column, side prefixes and excluded columns."""

    key: str
    home_prefix: str
    away_prefix: str
    exclude: tuple[str, ...]


TEAM_STATS = Family("team", "home_team_", "away_team_", ("rank",))
REST_STATS = Family("team_name", "home_rest_", "away_rest_", ("rank", "opponent_today"))
SCHEDULE_REST = Family("teams", "home_schedule_", "away_schedule_", ("rank",))


def all_null_columns(df: DataFrame, cols: list[str] | None = None) -> list[str]:
    """Columns without a single non-null (and non-NaN) value; one aggregation pass."""
    cols = list(cols if cols is not None else df.columns)
    if not cols:
        return []
    dtypes = dict(df.dtypes)
    exprs = []
    for c in cols:
        v = F.col(f"`{c}`")
        if dtypes[c] in ("double", "float"):
            v = F.when(~F.isnan(v), v)
        exprs.append(F.count(v).alias(c))
    row = df.agg(*exprs).first()
    return [c for c in cols if row[c] == 0]


def carried_columns(dim: DataFrame, family: Family) -> list[str]:
    candidates = [c for c in dim.columns if c != family.key and c not in family.exclude]
    empty = set(all_null_columns(dim, candidates))
    return [c for c in candidates if c not in empty]


def attach_sides(games: DataFrame, dim: DataFrame, family: Family, aliases: DataFrame,
                 home_col: str = "home_team", away_col: str = "away_team") -> DataFrame:
    """Left-join the dimension to both sides of every game under the family's prefixes."""
    carried = carried_columns(dim, family)
    keyed = canonicalize(dim, [family.key], aliases).select(F.col(family.key).alias("_team"), *carried)
    out = games
    for side_col, prefix in ((home_col, family.home_prefix), (away_col, family.away_prefix)):
        side = keyed.select(F.col("_team").alias("_k"), *[F.col(c).alias(prefix + c) for c in carried])
        out = out.join(side, out[side_col] == side["_k"], "left").drop("_k")
    return out
