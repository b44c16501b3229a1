"""Statistics pages to typed tables, and the three game sources side by side, on made-up rows."""

import datetime as dt

from courtline.plans import documents, games

PAGES = "page_id long, url string, fetched_at timestamp_ntz, html string"


def page(headers, *rows):
    head = "".join(f"<th>{h}</th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{v}</td>" for v in row) + "</tr>" for row in rows)
    return f"<p>made up</p><table><thead><tr>{head}</tr></thead>{body}</table>"


def test_referee_pages_become_typed_rows(spark, scratch):
    html = page(["REFEREE", "RANK", "EXPERIENCE (YEARS)", "HOME TEAM WIN%", "", "ROLE"],
                ["Ann &amp; Co", "", "12", "0.55", "x", "CREW"], ["Bo Ref", "3", "12.5", "n/a", "", "CHIEF"])
    time = dt.datetime(2025, 11, 1)
    spark.createDataFrame([
        (1, "https://stats.test/referee-stats/", time, html), (2, "https://stats.test/team-stats", time, html),
        (3, "https://stats.test/referee-stats", time, "<h1>Not found</h1>"), (4, "https://stats.test/referee-stats", time, page(["TEAM"], ["A"])),
    ], PAGES).write.parquet(f"{scratch}/web_pages.parquet")
    got = documents.scrape_referee_stats(spark, scratch).orderBy("row_no").collect()
    assert [(r.page_id, r.row_no, r.referee, r.rank, r.role, r.experience_years, r.home_team_win_pct, r.gender) for r in got] == [
        (1, 1, "Ann & Co", None, "CREW", 12, 0.55, None), (1, 2, "Bo Ref", 3.0, "CHIEF", None, None, None),
    ]


def test_team_pages_keep_their_time_in_folders_of_their_own(spark, scratch):
    first, second = dt.datetime(2025, 11, 1, 6), dt.datetime(2025, 11, 2, 6)
    spark.createDataFrame([
        (1, "https://stats.test/team-stats", first, page(["RANK", "TEAM", "W", "oPPG"], ["", "Alpha", "3", "101.5"])),
        (2, "https://stats.test/team-stats", second, page(["TEAM", "oPPG", "W"], ["Alpha", "99", "4"], ["Beta", "", "x"])),
    ], PAGES).write.parquet(f"{scratch}/web_pages.parquet")
    got = documents.scrape_team_stats_pages(spark, scratch, f"{scratch}/out").orderBy("page_id", "row_no").collect()
    assert [(r.page_id, r.row_no, r.snapshot_at, r.team, r.w, r.oppg) for r in got] == [
        (1, 1, first, "Alpha", 3, 101.5), (2, 1, second, "Alpha", 4, 99.0), (2, 2, second, "Beta", None, None),
    ]
    assert spark.read.parquet(f"{scratch}/out").select("snapshot").distinct().count() == 2


def landed_games(spark, folder):
    """One game told by all three sources, one by feed and log, and one by the log alone."""
    p1 = "regular_season_box_scores_2010_2024_part_1.csv"
    made = "fieldGoalsMade long, threePointersMade long, freeThrowsMade long"
    spark.createDataFrame([
        (p1, 1, "2024-25", "2025-01-03", 1, "AAA vs. BBB", "AAA", 1, 100, 0, 0, 0), (p1, 2, "2024-25", "2025-01-03", 1, "AAA vs. BBB", "BBB", 2, 90, 0, 0, 0),
    ], "source_file string, source_line long, season_year string, game_date string, gameId long, matchup string, teamTricode string, "
       f"personId long, points long, {made}").write.parquet(f"{folder}/box_scores.parquet")
    early, late = dt.datetime(2025, 1, 4), dt.datetime(2025, 1, 9)
    spark.createDataFrame([
        (7, "1/3/2025", 2024, "Final", 4, False, " alpha", "BBB", 101, 91, early),
        (8, "2025-01-05", 2024, "Final", 4, False, "Beta", "aaa", 80, 81, early), (8, "2025-01-05", 2024, "Final", 4, False, "Beta", "aaa", 80, 82, late),
        (9, "2025-01-05", 2024, "Final", 4, False, "BBB\t", "Alpha", 70, 71, late), (10, "2025-01-06", 2024, "7:00 pm", 0, False, "Beta", "Alpha", 0, 0, late),
    ], "id long, date string, season long, status string, period long, postseason boolean, home_team string, away_team string, "
       "home_score long, away_score long, updated_at timestamp_ntz").write.parquet(f"{folder}/extra_games.parquet")
    spark.createDataFrame([
        (1, "2024-25", "1", '"JAN 03, 2025"', "AAA vs. BBB ", 10), (2, "2024-25", "2", "Jan 5, 2025", "AAA @ BBB", 10),
        (1, "2024-25", "3", "Jan 7, 2025", "AAA @ BBB", 10), (2, "2024-25", "3", "Jan 7, 2025", "BBB vs. AAA", 10),
    ], "PLAYER_ID long, season string, Game_ID string, GAME_DATE string, MATCHUP string, PTS long").write.parquet(f"{folder}/player_gamelogs.parquet")
    spark.createDataFrame([("AAA", "Alpha"), ("Alpha", "Alpha"), ("BBB", "Beta"), ("Beta", "Beta")],
                          "alias string, canonical string").write.parquet(f"{folder}/team_aliases.parquet")


def test_each_game_is_told_by_its_best_source(spark, scratch):
    landed_games(spark, scratch)
    got = games.dedupe_cross_source_games(spark, scratch).orderBy("game_date").collect()
    assert [(r.game_date.day, r.home_team, r.away_team, r.home_score, r.away_score, r.source, r.matchup) for r in got] == [
        (3, "Alpha", "Beta", 100, 90, "box", "AAA vs. BBB"), (5, "Beta", "Alpha", 80, 82, "feed", None), (7, "Beta", "Alpha", None, None, "log", "AAA @ BBB"),
    ]


def test_feed_games_are_current_named_and_clean(spark, scratch):
    landed_games(spark, scratch)
    got = games.append_extra_games(spark, scratch).orderBy("id").collect()
    assert [(r.id, r.game_date.day, r.home_team, r.away_team, r.away_score, r.season_type, r.gameId) for r in got] == [
        (7, 3, "Alpha", "Beta", 91, "regular", None), (8, 5, "Beta", "Alpha", 82, "regular", None),
    ]


def test_team_figures_attach_to_both_sides(spark, scratch):
    landed_games(spark, scratch)
    spark.createDataFrame([(None, "Alpha", 5, None), (None, "BBB", 6, None), (None, "beta ", 7, None)],
                          "rank double, team string, gp long, cons double").write.parquet(f"{scratch}/team_stats.parquet")
    got = games.join_team_stats(spark, scratch)
    assert [c for c in got.columns if c.endswith(("_gp", "_cons", "_rank"))] == ["home_team_gp", "away_team_gp"]
    # A team that is listed twice doubles its games.
    assert sorted((r.gameId, r.home_team_gp, r.away_team_gp) for r in got.collect()) == [(1, 5, 6), (1, 5, 7)]
