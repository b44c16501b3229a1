"""Injury reports and landed web pages, processed as tables of text.

Report text arrives one row per page. Lines are exploded in place, classified with
built-in string predicates, and the current game and team are carried down the lines in
reading order. The text is parsed once: only lines that set a game or team or hold an entry are
shuffled, by document.

HTML is handled with regular expressions over the page text (scripts, styles and comments
removed first), which covers flat tables; nested tables and spanned cells are out of scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.text import strip_ws
from courtline.operators.joins import last_per_key

# Status words of an injury report entry.
STATUSES = ["Out", "Questionable", "Probable", "Available", "Doubtful"]

# Host prepended to relative report links.
REPORT_HOST = "https://files.league-office.test"
REPORT_MARKER = "Injury-Report_"


# --- lines -------------------------------------------------------------------------------

def report_lines(pages: DataFrame) -> DataFrame:
    """One row per line: ``(doc_id, page_no, line_no, line)``, line_no from 1 per page."""
    return pages.select(
        "doc_id", "page_no", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("_i", "line")
    ).select("doc_id", "page_no", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line")


def line_kind(line: Column) -> Column:
    """'game', 'team', 'player' or 'other'; the first rule that holds wins."""
    game = line.contains("@") & (line.contains("ET)") | line.contains("AM") | line.contains("PM"))
    team = (
        line.rlike(r"\p{L}")
        & ~line.rlike(r"\p{Ll}")
        & line.contains(" ")
        & line.rlike(r"^\s*\S+(\s+\S+){0,3}\s*$")
    )
    player = F.lit(False)
    for s in STATUSES:
        player = player | line.contains(s)
    return F.when(game, "game").when(team, "team").when(player, "player").otherwise("other")


def classify_report_lines(pages: DataFrame) -> DataFrame:
    lines = report_lines(pages)
    return lines.withColumn("kind", line_kind(F.col("line")))


# --- carrying state down a document --------------------------------------------------------

def entries_in_order(lines: DataFrame, is_entry: Column) -> DataFrame:
    """The entry lines, numbered from 1 per document, each with the game and team that hold there.

    ``lines`` has ``game`` and ``team`` on the lines that set them. All else is dropped before the one shuffle, which
    brings a document's few remaining lines into reading order. Its window only looks back, and spills if it must.
    """
    told = lines.withColumn("_entry", F.coalesce(is_entry, F.lit(False)))
    told = told.where(F.col("_entry") | F.col("game").isNotNull() | F.col("team").isNotNull())
    so_far = Window.partitionBy("doc_id").orderBy("page_no", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    return told.withColumns({
        "game": F.last("game", ignorenulls=True).over(so_far),
        "team": F.last("team", ignorenulls=True).over(so_far),
        "entry_no": F.count_if("_entry").over(so_far),
    }).where("_entry").drop("_entry")


# --- the line layout -----------------------------------------------------------------------

def _strip_reason(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \-–;:]+|[ \-–;:]+$", "")


def parse_player_line(line: Column) -> Column:
    """``struct(player_name, status, reason, ok)`` of a player line (line layout).

    The trimmed line is split at its first two single spaces. Pieces 1 and 2 are the name.
    The status is the third piece up to its first space, and the reason is that piece with
    every occurrence of the status removed and separators stripped from both ends. Two
    pieces give status 'Unknown' and an empty reason; one piece is not an entry.
    """
    t = strip_ws(line)
    parts = F.split(t, " ", 3)
    n = F.size(parts)
    name = F.concat_ws(" ", F.get(parts, 0), F.get(parts, 1))
    third = F.get(parts, 2)
    status3 = F.split_part(third, F.lit(" "), F.lit(1))
    reason3 = _strip_reason(F.replace(third, status3, F.lit("")))
    status = F.when(n >= 3, status3).otherwise(F.lit("Unknown"))
    reason = F.when(n >= 3, reason3).otherwise(F.lit(""))
    return F.struct(name.alias("player_name"), status.alias("status"), reason.alias("reason"), (n >= 2).alias("ok"))


def parse_spaced(pages: DataFrame) -> DataFrame:
    """Entries of line-layout reports: ``doc_id, entry_no, game, team, player_name, status, reason``."""
    line = F.col("line")
    lines = classify_report_lines(pages).select(
        "doc_id", "page_no", "line_no",
        F.when(F.col("kind") == "game", strip_ws(line)).alias("game"),
        F.when(F.col("kind") == "team", strip_ws(line)).alias("team"),
        F.when(F.col("kind") == "player", parse_player_line(line)).alias("entry"),
    )
    return entries_in_order(lines, F.col("entry.ok")).select(
        "doc_id", "entry_no", "game", "team", "entry.player_name", "entry.status", "entry.reason"
    )


# --- the run-together layout ---------------------------------------------------------------

def parse_compact_lines(lines: DataFrame) -> DataFrame:
    """Game, team and entry set by each run-together line (see ``parse_compact``).

    Tokens and the entry's place are columns of their own, so that Spark works them out once a line.
    """
    toks, at = F.col("_toks"), F.col("_at")
    statuses = F.array(*[F.lit(s) for s in STATUSES])
    staged = lines.withColumn("_toks", F.split("line", " ", -1))
    staged = staged.withColumn("_at", F.array_position(
        F.transform(toks, lambda t, i: t.contains(",") & F.coalesce(F.array_contains(statuses, F.get(toks, i + 1)), F.lit(False))), True
    ).cast("int") - 1)
    # Only what stands before the entry can set game or team.
    staged = staged.withColumn("_before", F.when(at >= 0, F.slice(toks, 1, at)).otherwise(toks))
    before = F.col("_before")

    def names_team(token: Column, i: Column) -> Column:
        not_yet = F.concat_ws(" ", F.slice(before, i + 2, 3)) == "NOT YET SUBMITTED"
        return token.rlike(r"^\p{L}+$") & ((i + 1 == at) | not_yet)

    def entry(value: Column) -> Column:
        return F.when(at >= 0, value)

    return staged.select(
        "doc_id", "page_no", "line_no",
        F.try_element_at(F.filter(before, lambda t: t.rlike(r"^\p{L}+@\p{L}+$")), F.lit(-1)).alias("game"),
        F.try_element_at(F.filter(before, names_team), F.lit(-1)).alias("team"),
        entry(F.get(toks, at)).alias("player_name"),
        entry(F.get(toks, at + 1)).alias("status"),
        entry(F.array_join(F.slice(toks, at + 3, F.size(toks)), " ")).alias("reason"),
    )


def parse_compact(pages: DataFrame) -> DataFrame:
    """Entries of run-together reports, e.g. ``07:00(ET) AAA@BBB RedFoxes Doe,Sam Out Knee``.

    Tokens are split on single spaces and scanned left to right: ``AAA@BBB`` sets the game,
    a letters-only token right before an entry (or before ``NOT YET SUBMITTED``) sets the
    team, and an entry is a token with a comma followed by a status word; the rest of the
    line is the reason. Game and team carry across lines and pages.
    """
    return entries_in_order(parse_compact_lines(report_lines(pages)), F.col("player_name").isNotNull()).select(
        "doc_id", "entry_no", "game", "team", "player_name", "status", "reason"
    )


def parse_any_layout(pages: DataFrame) -> DataFrame:
    """Entries of all reports. A time set right before ``(ET)`` on any page marks the run-together layout."""
    compact = pages.where(F.col("text").rlike(r"\d\(ET\)")).select("doc_id").distinct()
    return parse_compact(pages.join(compact, "doc_id", "left_semi")).unionByName(
        parse_spaced(pages.join(compact, "doc_id", "left_anti"))
    )


# --- report links ---------------------------------------------------------------------------

def report_time(stamp: Column) -> Column:
    """``yyyy-MM-dd_hhmma`` or ``yyyy-MM-dd_hha`` (12-hour clock) as a timestamp without zone."""
    m = r"^(\d{4})-(\d{2})-(\d{2})_(\d{2})(\d{2})?((?i:AM|PM))$"

    def g(i: int) -> Column:
        return F.regexp_extract(stamp, m, i)

    hour12 = g(4).try_cast("int")
    pm = F.upper(g(6)) == "PM"
    hour = F.when((hour12 >= 1) & (hour12 <= 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    minute = F.when(g(5) == "", F.lit(0)).otherwise(g(5).try_cast("int"))
    ts = F.try_make_timestamp_ntz(g(1).try_cast("int"), g(2).try_cast("int"), g(3).try_cast("int"), hour, minute,
                                  F.lit(0))
    return F.when(stamp.rlike(m), ts)


#: What is kept of a player's newest entry.
STATUS_COLUMNS = ["player_name", "doc_id", "report_time", "game", "team", "status", "reason"]


def timed_entries(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Entries with the time of their report, which stands in its address (one address per document)."""
    docs = pages.groupBy("doc_id").agg(F.min("report_url").alias("report_url"))
    stamp = F.replace(F.get(F.split(F.col("report_url"), REPORT_MARKER, -1), 1), F.lit(".pdf"), F.lit(""))
    times = docs.select("doc_id", report_time(stamp).alias("report_time"))
    return entries.join(times, "doc_id").select(*STATUS_COLUMNS, "entry_no")


def status_order() -> list[Column]:
    """Order of a player's entries: newer reports later, reports without a time first."""
    return [F.col("report_time").isNotNull(), F.col("report_time"), F.col("doc_id"), F.col("entry_no")]


def entries_of_known_teams(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Entries with the canonical name of their team as ``_team``; others are left out.

    A team is known by any alias, ignoring case and white space.
    """
    def key(text: str) -> Column:
        return F.lower(F.regexp_replace(text, r"(?U)\s+", ""))

    names = aliases.groupBy(key("alias").alias("_key")).agg(F.min("canonical").alias("_team"))
    return entries.join(names, key("team") == F.col("_key")).drop("_key")


def newest_team_reports(known: DataFrame) -> DataFrame:
    """Per team and day, how many players the day's newest report lists, in all and by status.

    ``known`` are timed entries with their ``_team``.
    """
    counts = known.where("report_time is not null").groupBy("_team", "report_time", "doc_id").agg(
        F.count(F.lit(1)).alias("listed"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in ("Out", "Doubtful", "Questionable")],
    ).withColumn("_day", F.to_date("report_time"))
    return last_per_key(counts, ["_team", "_day"], [F.col("report_time"), F.col("doc_id")]).drop("report_time")


def report_links(pages: DataFrame, host: str = REPORT_HOST) -> DataFrame:
    """Injury-report file links of each page in document order, with address and report time."""
    hrefs = pages.select(
        "page_id",
        F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(r"""(?i)href\s*=\s*["']([^"']*)["']"""), 1)).alias(
            "_i", "href"
        ),
    )
    links = hrefs.where(F.col("href").contains(REPORT_MARKER) & F.col("href").endswith(".pdf"))
    stamp = F.replace(F.get(F.split(F.col("href"), REPORT_MARKER, -1), 1), F.lit(".pdf"), F.lit(""))
    return links.select(
        "page_id",
        (F.col("_i") + 1).cast("bigint").alias("link_pos"),
        F.when(F.col("href").startswith("http"), F.col("href")).otherwise(F.concat(F.lit(host), F.col("href"))).alias("url"),
        stamp.alias("stamp"),
    ).withColumn("report_time", report_time(F.col("stamp")))


def latest_link(links: DataFrame) -> DataFrame:
    """Per page, the link with the greatest report time (nulls last), ties to the first link."""
    rank = F.struct(F.col("report_time").isNotNull().alias("a"), F.col("report_time").alias("b"), (-F.col("link_pos")).alias("c"))
    best = links.groupBy("page_id").agg(F.max_by(F.struct("link_pos", "url", "stamp", "report_time"), rank).alias("w"))
    return best.select("page_id", "w.*")
