import os

import pytest
from pyspark.sql import functions as F

from courtline.plans.deliveries import land_csv_sources
from courtline.plans.games import clean_games
from courtline.sources.delivery import SOURCES, header_key
from courtline.sources.sinks import write_csv
from courtline.sources.tables import read_table

PART = "regular_season_box_scores_2010_2024_part_1.csv"
PLAYOFF = "play_off_box_scores_2010_2024.csv"


def land(spark, scratch, **files):
    """Files of made-up deliveries, landed."""
    os.makedirs(f"{scratch}/in", exist_ok=True)
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    return land_csv_sources(spark, f"{scratch}/in", f"{scratch}/out")


def test_columns_are_bound_by_each_files_header(spark, scratch):
    regular = 'source_file,source_line,personName,points,gameId,other\r\n' + "\r\n".join([
        f'{PART},1," Ann ""A"", Jr. ",12.0,7,x', f'{PART},2,"two\nlines",N/A,8,y', f'{PART},2,"two\nlines",N/A,8,y', f'{PART},3,"NA","",x9,', f'{PART},4,na,12.5,nan,',
    ])
    playoff = f"﻿points,personName,source_line,source_file\n30,Žiga,1,{PLAYOFF}\n,None,2,{PLAYOFF}\n"
    out = land(spark, scratch, **{PART: regular, PLAYOFF: playoff, "more_box_scores.csv": "personName,points\nfirst,1\nsecond,2\n"})
    got = [tuple(r) for r in out.select("source_file", "source_line", "personName", "points", "gameId", "season_type").collect()]
    more = "more_box_scores.csv"
    assert sorted(got, key=str) == sorted([
        (PART, 1, ' Ann "A", Jr. ', 12, 7, "regular"), (PART, 2, "two\nlines", None, 8, "regular"), (PART, 2, "two\nlines", None, 8, "regular"),
        (PART, 3, None, None, None, "regular"), (PART, 4, "na", None, None, "regular"), (PLAYOFF, 1, "Žiga", 30, None, "playoff"),
        (PLAYOFF, 2, None, None, None, "playoff"), (more, 1, "first", 1, None, "regular"), (more, 2, "second", 2, None, "regular"),
    ], key=str)
    assert os.listdir(f"{scratch}/out") == ["box_scores.parquet"]  # absent sources are skipped


def test_site_headers_name_the_same_columns(spark, scratch):
    stats = "RANK,TEAM,oPPG,WIN%,eWIN%,GP\n,Made Up,110.5,0.6,,10\n"
    rest = "RANK,TEAM NAME,4IN5-B2B GP,3+ DAYS W%,B2B AED,1 DAY GP\n,Made Up,1,0.25,-3.5,4\n"
    schedule = "TEAMS,5-IN-7,1-DAY REST,3+DAYS REST,BOTH TEAMS  RESTED or NO-REST\nMade Up,1,2,3,4\n"
    land(spark, scratch, **{PART: "points\n1\n", "team_stats.csv": stats, "rest_stats.csv": rest, "schedule_rest.csv": schedule})
    row = {t: read_table(spark, f"{scratch}/out", t).first() for t in ("team_stats", "rest_stats", "schedule_rest")}
    assert row["team_stats"].team == "Made Up" and (row["team_stats"].oppg, row["team_stats"].win_pct, row["team_stats"].ewin_pct) == (110.5, 0.6, None)
    found = row["rest_stats"]
    assert (found.four_in_five_b2b_gp, found.three_plus_days_win_pct, found.b2b_aed, found.one_day_gp) == (1, 0.25, -3.5, 4)
    found = row["schedule_rest"]
    assert (found.five_in_seven, found.one_day_rest, found.three_plus_days_rest, found.both_teams_rested_or_no_rest) == (1, 2, 3, 4)
    for table, columns in SOURCES.items():
        names = spark.createDataFrame([], columns).columns
        assert len({header_key(n) for n in names}) == len(names), table


def test_box_scores_are_required(spark, scratch):
    with pytest.raises(FileNotFoundError):
        land(spark, scratch, **{"team_stats.csv": "TEAM\nMade Up\n"})
    assert not os.path.exists(f"{scratch}/out")


def test_landed_tables_serve_the_other_jobs(spark, tiny, scratch):
    for table in ("box_scores", "extra_games"):
        rows = read_table(spark, tiny, table)
        write_csv(rows.select([F.col(c).cast("string") for c in rows.columns[::-1]]), f"{scratch}/in/{table}.csv")
    land_csv_sources(spark, f"{scratch}/in", f"{scratch}/out")
    read_table(spark, tiny, "team_aliases").write.parquet(f"{scratch}/out/team_aliases.parquet")
    games = [sorted(map(str, clean_games(spark, folder).collect())) for folder in (tiny, f"{scratch}/out")]
    assert games[0] == games[1]
    assert read_table(spark, f"{scratch}/out", "extra_games").exceptAll(
        read_table(spark, tiny, "extra_games").replace(["NA", "N/A", "NaN", "nan", "NULL", "null", "None", ""], None)
    ).count() == 0
