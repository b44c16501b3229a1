import random

import pandas as pd
from pyspark.sql import functions as F

from courtline.operators.clean import clean_games, quarantine, rule_counts
from courtline.operators.games import box_scores_to_games
from courtline.operators.joins import first_per_key, with_global_position

P1 = "regular_season_box_scores_2010_2024_part_1.csv"
PO = "play_off_box_scores_2010_2024.csv"
BOX = (
    "source_file string, source_line bigint, season_year string, game_date string, gameId bigint, matchup string, "
    "teamTricode string, personId bigint, points bigint, fieldGoalsMade bigint, threePointersMade bigint, "
    "freeThrowsMade bigint"
)


def _aliases(spark):
    # Made-up three-team dictionary for the test.
    return spark.createDataFrame(
        [("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Gamma"), ("OLD", "Alpha")], "alias string, canonical string"
    )


def test_rollup_rules(spark):
    # Made-up feed rows, including a late first row, a stray team, a copy and odd matchups.
    rows = [
        (P1, 5, "2014-15", "2015-03-04", 1, "BBB @ AAA", "AAA", 1, 10, 4, 1, 1),
        (P1, 6, "2014-15", "2015-03-04", 1, "BBB @ AAA", "BBB", 2, 7, 3, 0, 1),
        (P1, 6, "2014-15", "2015-03-04", 1, "BBB @ AAA", "BBB", 2, 7, 3, 0, 1),
        (P1, 7, "2014-15", "2015-03-04", 1, "BBB @ AAA", "CCC", 3, 50, 0, 0, 0),
        (P1, 2, "2014-15", "2015-03-03", 1, " AAA vs. BBB ", "AAA", 4, None, 1, 0, 0),
        (P1, 10, "2014-15", "x", 2, "?", "BBB", 5, 0, 2, 1, 0),
        (P1, 11, "2014-15", "x", 2, "?", "CCC", 6, None, 5, 0, 2),
        (P1, 12, "2014-15", "x", 2, "?", None, 7, 3, 0, 0, 0),
        (PO, 1, None, "y", 3, "AAA VS BBB", "AAA", 8, 3, 1, 0, 0),
        (P1, 13, "2014-15", "z", None, "AAA @ BBB", "AAA", 9, 3, 1, 0, 0),
        ("other.csv", 1, "2014-15", "z", 4, "AAA @ BBB", "AAA", 9, 3, 1, 0, 0),
    ]
    box = spark.createDataFrame(rows, BOX)
    got = {r.gameId: r for r in box_scores_to_games(box, _aliases(spark)).collect()}
    assert set(got) == {1, 2, 4}
    assert got[4].season_type == "regular"  # from a file that no list names
    g1 = got[1]
    # The earliest row (line 2) gives date and matchup: home AAA, away BBB.
    assert (g1.game_date, g1.matchup, g1.home_team_code, g1.away_team_code) == ("2015-03-03", "AAA vs. BBB", "AAA", "BBB")
    assert (g1.home_team, g1.away_team, g1.home_score, g1.away_score) == ("Alpha", "Beta", 10, 14)
    # Unreadable matchup, two known codes: first seen is home; both sums 0 -> rebuilt from shots.
    g2 = got[2]
    assert (g2.home_team_code, g2.away_team_code, g2.home_score, g2.away_score) == ("BBB", "CCC", 5, 12)
    assert g2.season_type == "regular"


def _games(spark, rows):
    return spark.createDataFrame(
        rows, "gameId bigint, game_date date, home_team string, away_team string, home_score bigint, away_score bigint, _ord bigint"
    )


def test_cleaning_rules_and_idempotence(spark):
    import datetime as dt

    d = dt.date(2020, 1, 1)
    g = _games(spark, [
        (1, d, "A", "B", 100, 90, 5),
        (2, d, "A", "B", 101, 91, 3),
        (3, d, "B", "A", 100, 90, 4),
        (4, d, None, "B", 0, 95, 6),
        (5, d, None, "B", 10, 95, 7),
        (6, d, "A", "C", 0, 0, 1),
        (7, None, "A", "C", 1, 2, 1),
        (8, d, "A", "C", 201, 2, 1),
        (9, d, "A", "C", None, 2, 1),
        (10, d, "A", "C", 80, 70, 2),
    ])
    order = [F.col("_ord")]
    kept = {r.gameId for r in clean_games(g, order).collect()}
    assert kept == {2, 3, 4, 10}
    again = {r.gameId for r in clean_games(clean_games(g, order), order).collect()}
    assert again == kept
    reasons = {r.gameId: r.reason for r in quarantine(g, order).collect()}
    assert reasons == {1: "duplicate", 2: None, 3: None, 4: None, 5: "duplicate", 6: "zero_zero", 7: "bad_date",
                       8: "out_of_range", 9: "missing_score", 10: None}
    c = rule_counts(g, "box").collect()[0]
    assert (c.rows_before, c.missing_score, c.bad_date, c.out_of_range, c.zero_zero, c.duplicate, c.rows_after) == (
        10, 1, 1, 1, 1, 2, 4)


def test_first_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", None]), rnd.randint(0, 3), rnd.randint(0, 50), rnd.randint(0, 9)) for _ in range(400)]
    df = spark.createDataFrame(data, "k string, j int, o int, v int")
    got = sorted((tuple(r) for r in first_per_key(df.repartition(7), ["k", "j"], [F.col("o"), F.col("v")]).collect()),
                 key=str)
    pdf = pd.DataFrame(data, columns=["k", "j", "o", "v"]).sort_values(["o", "v"])
    exp = pdf.groupby(["k", "j"], dropna=False, sort=False).head(1)
    expected = sorted((tuple(None if pd.isna(x) else x for x in t) for t in exp.itertuples(index=False)), key=str)
    assert got == expected


def test_global_position_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice([None, rnd.randint(0, 30)])) for i in range(500)]
    df = spark.createDataFrame(data, "id long, d int").repartition(9)
    out = with_global_position(df, [F.col("d").asc_nulls_last(), F.col("id")]).collect()
    by_pos = [r.id for r in sorted(out, key=lambda r: r.position)]
    expected = [i for i, _ in sorted(data, key=lambda t: (t[1] is None, t[1] if t[1] is not None else 0, t[0]))]
    assert by_pos == expected
    assert sorted(r.position for r in out) == list(range(1, 501))


def test_an_empty_source_keeps_its_audit_row(spark):
    got = rule_counts(_games(spark, []), "none yet").collect()
    assert [(r.source, r.rows_before, r.duplicate, r.rows_after) for r in got] == [("none yet", 0, 0, 0)]
