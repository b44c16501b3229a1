import datetime as dt
import hashlib

from pyspark.sql import functions as F

from courtline.functions.dates import with_game_date
from courtline.functions.ids import game_key, surrogate_id
from courtline.functions.matchups import parse_matchup
from courtline.functions.names import canonicalize, lookup_codes

D = dt.date


def test_dates_per_value_and_invalid(spark):
    cases = {
        "2015-3-4": D(2015, 3, 4),
        "3/4/2021": D(2021, 3, 4),
        "13/4/2021": D(2021, 4, 13),
        "2015.3.4": D(2015, 3, 4),
        "4.13.2015": D(2015, 4, 13),
        "Mar 04, 2015": D(2015, 3, 4),
        "NOV 15, 2025": D(2025, 11, 15),
        "March 4, 2015": D(2015, 3, 4),
        "4 mar 2015": D(2015, 3, 4),
        "20150304": D(2015, 3, 4),
        "2025-01-15T00:00:00.000Z": D(2025, 1, 15),
        ' "Nov 15, 2025" ': D(2025, 11, 15),
        "2015-02-30": None,
        "10:00": None,
        "2021": None,
        "nan": None,
        "NaT": None,
        "None": None,
        "": None,
        "3/4/21": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.d for r in with_game_date(df, "raw", "d").collect()}
    assert got == cases


def test_date_labels(spark):
    df = spark.createDataFrame([("3/4/2021",), ("13/4/2021",), ("nan",), ("junk",), (None,)], "raw string")
    got = {r.raw: r.f for r in with_game_date(df, "raw", "d", label_col="f").collect()}
    assert got == {"3/4/2021": "M/d/yyyy", "13/4/2021": "d/M/yyyy", "nan": "null", "junk": "none", None: "null"}


def test_matchups(spark):
    cases = [
        ("AAA @ BBB", ("BBB", "AAA", True)),
        ("  AAA@BBB@CCC ", ("BBB", "AAA", True)),
        ("AAA vs. BBB", ("AAA", "BBB", True)),
        ("AAA vs BBB", ("AAA", "BBB", True)),
        ("AAA VS BBB", (None, None, False)),
        ("Cavs vs. Mavs", (None, None, False)),
        ("?", (None, None, False)),
        (None, (None, None, False)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "m string")
    out = df.select("m", parse_matchup(F.col("m")).alias("p")).collect()
    got = {r.m: (r.p.home, r.p.away, r.p.parsed) for r in out}
    assert got == dict(cases)


def _aliases(spark):
    # Made-up dictionary for the test; one entry is stored twice.
    return spark.createDataFrame(
        [("KPK", "Kestrel Point Kites"), ("Kites", "Kestrel Point Kites"), ("Kestrel Point Kites", "Kestrel Point Kites"),
         ("Kites", "Kestrel Point Kites"), ("ARV", "Arvenport Herons"), ("Arvenport Herons", "Arvenport Herons")],
        "alias string, canonical string",
    )


def test_canonicalize_trims_and_ignores_case(spark):
    df = spark.createDataFrame([(" kites\t",), ("KPK",), ("kpk",), ("Unknown Team ",), (None,)], "t string")
    got = [r.t for r in canonicalize(df, ["t"], _aliases(spark)).collect()]
    assert sorted(got, key=str) == sorted(
        ["Kestrel Point Kites", "Kestrel Point Kites", "Kestrel Point Kites", "Unknown Team", None], key=str
    )
    twice = canonicalize(canonicalize(df, ["t"], _aliases(spark)), ["t"], _aliases(spark))
    assert sorted([r.t for r in twice.collect()], key=str) == sorted(got, key=str)


def test_code_lookup_is_exact(spark):
    df = spark.createDataFrame([("KPK",), ("kpk",), ("ZZZ",)], "c string")
    got = sorted(r.c for r in lookup_codes(df, ["c"], _aliases(spark)).collect())
    assert got == ["Kestrel Point Kites", "ZZZ", "kpk"]


def test_surrogate_id_matches_md5_prefix(spark):
    df = spark.createDataFrame([(D(2025, 11, 15), " KPK @ ARV "), (D(2024, 1, 2), "A vs. B")], "d date, m string")
    out = df.select(game_key(F.col("d"), F.col("m")).alias("k"), surrogate_id(game_key(F.col("d"), F.col("m"))).alias("i"))
    for r in out.collect():
        assert r.i == int(hashlib.md5(r.k.encode("utf-8")).hexdigest()[:15], 16)
    assert {r.k for r in out.collect()} == {"2025-11-15_KPK @ ARV", "2024-01-02_A vs. B"}
