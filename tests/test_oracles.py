"""Jobs against the DuckDB SQL kept next to them, on the small and the odd tables."""

import glob
import importlib
import math
import os

import duckdb
import pytest

PLAN_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "courtline", "plans")
SQL = sorted(glob.glob(os.path.join(PLAN_DIR, "*.sql")))
MODULES = ["games", "quality", "documents", "analytics", "rosters", "streams"]


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(f"courtline.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def _duck(sql, folder):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def v(x):
        if x is None or (isinstance(x, float) and math.isnan(x)):
            return None
        return round(x, 6) if isinstance(x, float) else str(x)

    return sorted((tuple(v(x) for x in r) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_path", SQL, ids=[os.path.basename(p)[:-4] for p in SQL])
def test_job_matches_sql(spark, data_root, sql_path, folder):
    name = os.path.basename(sql_path)[:-4]
    d = os.path.join(data_root, folder)
    df = _job(name)(spark, d)
    got = _norm(df.collect())
    exp = _norm(_duck(open(sql_path).read(), d))
    assert got == exp
