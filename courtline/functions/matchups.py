"""Matchup text to home and away codes.

``AAA @ BBB`` is written from the away side: the piece before the first ``@`` is away and
the next piece is home (later pieces are ignored). ``AAA vs. BBB`` is written from the
home side: after turning ``vs.`` into ``vs`` the text must split on ``vs`` into exactly two
pieces, home then away. Both tests are case-sensitive, so ``AAA VS BBB`` is unparsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import strip_ws


def parse_matchup(raw: Column) -> Column:
    """``struct(home, away, parsed, first)`` of a matchup; ``first`` is the writer's own side."""
    m = strip_ws(raw)
    at = F.split(m, "@", -1)
    vs = F.split(F.regexp_replace(m, r"vs\.", "vs"), "vs", -1)
    has_at = m.contains("@")
    vs_ok = (~has_at) & m.contains("vs") & (F.size(vs) == 2)
    home = F.when(has_at, strip_ws(F.get(at, 1))).when(vs_ok, strip_ws(F.get(vs, 0)))
    away = F.when(has_at, strip_ws(F.get(at, 0))).when(vs_ok, strip_ws(F.get(vs, 1)))
    parsed = F.coalesce(has_at | vs_ok, F.lit(False))
    first = F.when(has_at, away).when(vs_ok, home)
    return F.struct(home.alias("home"), away.alias("away"), parsed.alias("parsed"), first.alias("first"))
