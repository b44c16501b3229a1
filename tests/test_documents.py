import datetime as dt

from pyspark.sql import functions as F

from courtline.operators import documents as D
from courtline.operators.documents import (
    classify_report_lines, latest_link, parse_compact, parse_spaced, report_links, report_time,
)

# A made-up two-page report in the line layout; page 2 is stored first.
PAGE1 = "\n".join([
    "Injury Report: 11/02/25 04:00 PM",
    "11/02/2025 09:00 (ET) AAA@BBB",
    "ALPHA TEAM",
    "Doe, Jane Out Injury/Illness - Knee; Soreness",
    "Roe, Rick Questionable",
    "BETA TEAM",
    "Poe, Ed Probable Rest - Probable",
    "Page 1 of 2",
])
PAGE2 = "\n".join([
    "Moe, Max Available G League - Two-Way",
    "07:00 (ET) CCC@AAA",
    "Solo",
    "Page 2 of 2",
])


def _pages(spark):
    return spark.createDataFrame(
        [(1, "https://x.test/Injury-Report_2025-11-02_04PM.pdf", 2, PAGE2),
         (1, "https://x.test/Injury-Report_2025-11-02_04PM.pdf", 1, PAGE1)],
        "doc_id bigint, report_url string, page_no int, text string",
    )


def test_line_kinds(spark):
    got = {(r.page_no, r.line_no): r.kind for r in classify_report_lines(_pages(spark)).collect()}
    assert got[(1, 1)] == "other"
    assert got[(1, 2)] == "game" and got[(1, 3)] == "team" and got[(1, 4)] == "player"
    assert got[(1, 8)] == "other" and got[(2, 2)] == "game" and got[(2, 3)] == "other"


def test_spaced_parse_carries_across_pages(spark):
    out = [tuple(r) for r in parse_spaced(_pages(spark)).orderBy("entry_no").collect()]
    assert out == [
        (1, 1, "11/02/2025 09:00 (ET) AAA@BBB", "ALPHA TEAM", "Doe, Jane", "Out", "Injury/Illness - Knee; Soreness"),
        (1, 2, "11/02/2025 09:00 (ET) AAA@BBB", "ALPHA TEAM", "Roe, Rick", "Questionable", ""),
        (1, 3, "11/02/2025 09:00 (ET) AAA@BBB", "BETA TEAM", "Poe, Ed", "Probable", "Rest"),
        (1, 4, "11/02/2025 09:00 (ET) AAA@BBB", "BETA TEAM", "Moe, Max", "Available", "G League - Two-Way"),
    ]


def test_compact_parse(spark):
    # Made-up run-together report text.
    text = "\n".join([
        "07:00(ET) AAA@BBB RedFoxes Doe,Sam Out Knee",
        "Roe,Al Questionable",
        "BlueJays NOT YET SUBMITTED",
        "08:00(ET) CCC@DDD Moe,Max Doubtful Back Spasms",
    ])
    pages = spark.createDataFrame([(9, "u", 1, text)], "doc_id bigint, report_url string, page_no int, text string")
    out = [tuple(r) for r in parse_compact(pages).orderBy("entry_no").collect()]
    assert out == [
        (9, 1, "AAA@BBB", "RedFoxes", "Doe,Sam", "Out", "Knee"),
        (9, 2, "AAA@BBB", "RedFoxes", "Roe,Al", "Questionable", ""),
        (9, 3, "CCC@DDD", "BlueJays", "Moe,Max", "Doubtful", "Back Spasms"),
    ]


def test_report_links_and_latest(spark):
    html = (
        '<a href="/r/Injury-Report_2025-11-16_12PM.pdf">a</a><a href="https://h/Injury-Report_2025-11-16_0545PM.pdf">b</a>'
        '<a href="/r/Injury-Report_2025-11-17_05PM.PDF">c</a><a href="/r/Injury-Report_undated.pdf">d</a>'
        '<a href="/r/Injury-Report_2025-11-16_0545PM.pdf">e</a>'
    )
    pages = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    links = [tuple(r) for r in report_links(pages, host="https://files.test").orderBy("link_pos").collect()]
    assert [x[1] for x in links] == [1, 2, 4, 5]
    assert links[0][2] == "https://files.test/r/Injury-Report_2025-11-16_12PM.pdf"
    assert links[0][4] == dt.datetime(2025, 11, 16, 12, 0) and links[1][4] == dt.datetime(2025, 11, 16, 17, 45)
    assert links[2][4] is None
    best = latest_link(report_links(pages)).collect()[0]
    assert (best.link_pos, best.stamp) == (2, "2025-11-16_0545PM")


def test_report_time_forms(spark):
    df = spark.createDataFrame([("2025-11-16_12AM",), ("2025-11-16_0100PM",), ("2025-11-16_13PM",), ("x",)], "s string")
    got = [r.t for r in df.select(report_time(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2025, 11, 16, 0, 0), dt.datetime(2025, 11, 16, 13, 0), None, None]


def test_newest_report_of_the_day_lists_each_side(spark):
    # Made-up reports: 1 and 2 of one day in both layouts, 3 of the day after, 4 without a readable time.
    url = "/Injury-Report_2025-01-{}.pdf"
    pages = spark.createDataFrame([
        (1, url.format("05_01PM"), 1, "RED FOXES\nDoe, Sam Out Knee\nRoe, Kim Doubtful Back"),
        (2, url.format("05_0530PM"), 1, "07:00(ET) AAA@BBB RedFoxes Doe,Sam Questionable Knee"),
        (3, url.format("06_01PM"), 1, "BLUE JAYS\nPoe, Lee Out Foot\nUNKNOWN TEAM\nLow, Max Out Foot"),
        (4, url.format("soon"), 1, "BLUE JAYS\nPoe, Lee Out Foot"),
    ], "doc_id bigint, report_url string, page_no int, text string")
    aliases = spark.createDataFrame([("red foxes", "Red Foxes"), ("Blue Jays", "Jays"), ("BlueJays", "Jays")], "alias string, canonical string")
    found = D.newest_team_reports(D.entries_of_known_teams(D.timed_entries(D.parse_any_layout(pages), pages), aliases))
    columns = ["_team", "doc_id", "listed", "out", "doubtful", "questionable"]
    assert sorted(tuple(r) for r in found.select(columns).collect()) == [("Jays", 3, 1, 1, 0, 0), ("Red Foxes", 2, 1, 0, 0, 1)]
