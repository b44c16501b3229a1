"""CSV files whose quoted fields hold line breaks, read by many tasks.

A block from the middle of a file does not tell whether it begins inside a quoted field. So the lines of each block are
dealt to records twice, as if it began outside quotes and as if it began inside. The ends of the blocks before it then tell
which is right, and only records of several lines are put together across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from courtline.session import new_output_dir

#: How delivered files are written: a quote in a quoted field is doubled, and blanks count.
FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'

#: A line that begins outside quotes and ends inside. Quotes within a field that does not begin with one are plain text.
ENDS_QUOTED = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}(?!")'
_ends_quoted = re.compile(ENDS_QUOTED.encode()).match

#: Stands for the first line of a record that began in an earlier block.
EARLIER = -1

MARKED = "file string, block bigint, value binary, line bigint, out_first bigint, out_open boolean, in_first bigint, in_open boolean"
NAMES = [column.split()[0] for column in MARKED.split(", ")]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any line of the files is not a record of its own, or would not be read as one."""
    line = F.col("value")
    broken = line.contains('"') & line.rlike(ENDS_QUOTED)
    inner_return = F.instr(line, "\r").between(1, F.length(line) - 1)
    blank = (line != "") & (F.trim(line) == "")
    return bool(_lines(spark, path).agg(F.bool_or(broken | inner_return | blank)).first()[0])


def mark_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block, and give the first line of their record and whether it goes on after them.

    Both are given for a block that begins outside quotes (``out_``) and for one that begins inside (``in_``). A line's number is
    its block's place in the file plus the lines before it there, so numbers grow along the file.
    """
    block, line, begun = None, 0, [None, EARLIER]
    for batch in batches:
        marks = []
        for file, start, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if block != (file, start):
                block, line, begun = (file, start), start, [None, EARLIER]
            mark = [line]
            for i, first in enumerate(begun):
                still = first is not None
                if b'"' in value:
                    still = bool(_ends_quoted(b'"' + value if still else value))
                first = line if first is None else first
                begun[i] = first if still else None
                mark += [first, still]
            marks.append(mark)
            line += 1
        if marks:
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, zip(*marks, strict=True))], NAMES)


def open_records(ends: list[Row]) -> list[tuple[str, int, int | None]]:
    """For each block, in order, the first line of the record that it begins in; null if it begins with a new one."""
    found, file, begun = [], None, None
    for end in ends:
        if end.file != file:
            file, begun = end.file, None
        found.append((end.file, end.block, begun))
        first, still = (end.out_first, end.out_open) if begun is None else (end.in_first, end.in_open)
        if not still:
            begun = None
        elif first != EARLIER:
            begun = first
    return found


def _without_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def read_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """All records but the header of each file, in order, as texts ``c0``, ``c1`` and so on. Lines end in LF or CRLF.

    The marked lines are saved first: where blocks begin can change from one reading to the next.
    """
    saved = new_output_dir(spark, "csv_lines")
    lines = _lines(spark, path).select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    lines.mapInArrow(mark_records, MARKED).write.parquet(saved)
    lines = spark.read.schema(MARKED).parquet(saved)
    # One row a block, however long the files are.
    ends = lines.groupBy("file", "block").agg(F.max_by(F.struct("out_first", "out_open", "in_first", "in_open"), "line").alias("end"))
    begun = spark.createDataFrame(open_records(ends.select("file", "block", "end.*").orderBy("file", "block").collect()), "file string, block bigint, begun bigint")
    outside = F.col("begun").isNull()
    first = F.when(outside, F.col("out_first")).when(F.col("in_first") == EARLIER, F.col("begun")).otherwise(F.col("in_first"))
    lines = lines.join(F.broadcast(begun), ["file", "block"]).select(
        "file", "line", F.col("value").cast("string").alias("value"), first.alias("first"), F.when(outside, F.col("out_open")).otherwise(F.col("in_open")).alias("open"),
    )
    whole = (F.col("line") == F.col("first")) & ~F.col("open")
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = lines.where(~whole).groupBy("file", "first").agg(F.array_join(parts["value"], "\n").alias("value"))
    records = lines.where(whole).select("file", "first", "value").unionByName(joined).where("first > 0")
    records = records.withColumn("value", _without_return(F.col("value"))).where("value != ''").orderBy("file", "first")
    schema = ", ".join(f"c{i} string" for i in range(n_fields))
    options = {name: str(value).lower() for name, value in FORMAT.items()} | {"multiLine": "true"}
    return records.select(F.from_csv("value", F.lit(schema), options).alias("r")).select("r.*")
