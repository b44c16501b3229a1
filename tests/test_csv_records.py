import csv
import random

import pytest
from pyspark.sql import functions as F

from courtline.sources.csv_records import has_line_breaks, read_records
from courtline.sources.delivery import read_delivered


@pytest.fixture()
def small_blocks(spark):
    """Files are cut every 1000 bytes, so that short ones have many blocks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_read_by_many_tasks(spark, scratch, small_blocks, end):
    # Made-up texts of quotes, commas and line breaks; one field is longer than several blocks.
    pick = random.Random(5)
    texts = ["".join(pick.choices(['"', ",", "\n", "\r\n", "\r", " ", "a", "ž"], k=pick.randrange(1, 12))) + "." for _ in range(600)]
    texts[300] = 'x,"\n' * 1500 + "."
    rows = [(str(i), text, str(i)) for i, text in enumerate(texts)]
    write(f"{scratch}/made_up.csv", [("id", "text\nof it", "again"), *rows], end)
    got = read_records(spark, f"{scratch}/made_up.csv", 3)
    assert [tuple(r) for r in got.collect()] == rows
    read = read_delivered(spark, f"{scratch}/made_up.csv", spark.createDataFrame([], "again string, id bigint").schema)
    assert sorted(map(tuple, read.collect())) == [(str(i), i) for i in sorted(range(600), key=str)]


def test_files_without_line_breaks_are_split(spark, scratch, small_blocks):
    write(f"{scratch}/made_up.csv", [("id", "text"), *((i, 'a, "b"') for i in range(500))])
    read = read_delivered(spark, f"{scratch}/made_up.csv", spark.createDataFrame([], "id bigint, text string").schema)
    assert sorted(map(tuple, read.collect())) == [(i, 'a, "b"') for i in range(500)]
    assert read.select(F.spark_partition_id()).distinct().count() > 4


def test_quotes_inside_plain_fields_open_nothing(spark, scratch):
    with open(f"{scratch}/made_up.csv", "w", encoding="utf-8") as file:
        file.write('id,height,name\n1,6\'5",a\n2,,"b"\n3,"6\'7""",c\n')
    assert not has_line_breaks(spark, f"{scratch}/made_up.csv")
    with open(f"{scratch}/made_up.csv", "a", encoding="utf-8") as file:
        file.write('4,6\'9","two\nlines"\n')
    got = read_records(spark, f"{scratch}/made_up.csv", 3).collect()
    assert [tuple(r) for r in got] == [("1", "6'5\"", "a"), ("2", None, "b"), ("3", "6'7\"", "c"), ("4", "6'9\"", "two\nlines")]
