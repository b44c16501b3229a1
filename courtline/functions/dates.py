"""Game-date parsing by a closed, ordered list of formats.

Each raw text is cleaned (white space and surrounding quotes stripped; ``nan``, ``None``,
``NaT`` and empty are missing), then the first format that matches the whole text *and*
names a real calendar day wins. The choice is per value, so ``3/4/2021`` is 4 March
(month first wins) while ``13/4/2021`` falls through to day first and is 13 April.
Everything runs as built-in expressions (``try_to_date`` per format, short-circuited by
``coalesce``), inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import clean_token

# The format list, in priority order, in Spark's pattern letters. Spark's parser is strict:
# the pattern must consume the whole text, years need four digits, month names ignore case
# and impossible days (30 February) fail, so ``try_to_date`` implements each rule directly.
# Each format also has a cheap shape test, so the parser only runs on text that can match
# (a failed parse costs far more than a regular-expression test).
_N = r"\d{1,2}"
DATE_FORMATS: list[tuple[str, str]] = [
    ("yyyy-M-d", rf"^\d{{4}}-{_N}-{_N}$"),
    ("M/d/yyyy", rf"^{_N}/{_N}/\d{{4}}$"),
    ("d/M/yyyy", rf"^{_N}/{_N}/\d{{4}}$"),
    ("yyyy/M/d", rf"^\d{{4}}/{_N}/{_N}$"),
    ("M-d-yyyy", rf"^{_N}-{_N}-\d{{4}}$"),
    ("d-M-yyyy", rf"^{_N}-{_N}-\d{{4}}$"),
    ("yyyy.M.d", rf"^\d{{4}}\.{_N}\.{_N}$"),
    ("M.d.yyyy", rf"^{_N}\.{_N}\.\d{{4}}$"),
    ("d.M.yyyy", rf"^{_N}\.{_N}\.\d{{4}}$"),
    ("MMM d, yyyy", rf"^[A-Za-z]{{3}} {_N}, \d{{4}}$"),
    ("MMMM d, yyyy", rf"^[A-Za-z]+ {_N}, \d{{4}}$"),
    ("d MMM yyyy", rf"^{_N} [A-Za-z]{{3}} \d{{4}}$"),
    ("yyyyMMdd", r"^\d{8}$"),
]

# Last resort: an ISO date-time; its date part is kept and any zone is ignored.
ISO_LABEL = "ISO date-time"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Formats that read the month first; a value they parse is ambiguous when day and month
# are both at most 12 and differ.
MONTH_FIRST = ["M/d/yyyy", "M-d-yyyy", "M.d.yyyy"]


def _candidates_of_clean(text: Column, formats=None) -> list[tuple[str, Column]]:
    fmts = formats if formats is not None else DATE_FORMATS
    cands = [
        (f, F.when(text.rlike(shape), F.try_to_date(text, f)) if shape else F.try_to_date(text, f))
        for f, shape in ((x if isinstance(x, tuple) else (x, None)) for x in fmts)
    ]
    if formats is None:
        iso = F.when(text.rlike(ISO_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
        cands.append((ISO_LABEL, iso))
    return cands


def parse_clean_date(text: Column, formats=None) -> Column:
    """Calendar date of already cleaned text (see ``clean_token``), or null."""
    return F.coalesce(*[c for _, c in _candidates_of_clean(text, formats)])


def parse_game_date(raw: Column, formats=None) -> Column:
    """Calendar date of a raw date text, or null when no format matches.

    For whole tables prefer ``with_game_date``, which cleans the text once per row.
    """
    return parse_clean_date(clean_token(raw), formats)


def _label_of_clean(text: Column, formats=None) -> Column:
    cands = _candidates_of_clean(text, formats)
    label = F.coalesce(*[F.when(c.isNotNull(), F.lit(lbl)) for lbl, c in cands], F.lit("none"))
    return F.when(text.isNull(), F.lit("null")).otherwise(label)


def is_ambiguous(raw: Column, label: Column) -> Column:
    """Month-first parse whose day and month could be swapped (both at most 12, different)."""
    text = clean_token(raw)
    a = F.regexp_extract(text, r"^(\d{1,2})\D", 1).try_cast("int")
    b = F.regexp_extract(text, r"^\d{1,2}\D(\d{1,2})\D", 1).try_cast("int")
    return label.isin(MONTH_FIRST) & (a <= 12) & (b <= 12) & (a != b)


def with_game_date(df, raw_col: str, out_col: str = "game_date", label_col: str | None = None, formats=None):
    """Add ``out_col`` (and optionally the format label) parsed from ``raw_col``.

    The raw text is cleaned once in its own projection and every format reads that column,
    instead of repeating the cleaning inside each branch of the ``coalesce``.
    """
    staged = df.withColumn("_date_text", clean_token(F.col(raw_col)))
    text = F.col("_date_text")
    staged = staged.withColumn(out_col, parse_clean_date(text, formats))
    if label_col:
        staged = staged.withColumn(label_col, _label_of_clean(text, formats))
    return staged.drop("_date_text")
