import gzip
import hashlib
import os
import random
from urllib.parse import quote

import pytest

from courtline.llm.web_archive import page_of, read_archives, record_id, records_of, write_archives

SCHEMA = "page_id long, url string, html string, digest string, owner int"


def made_up_pages(rng):
    shared = ["".join(rng.choices("<p>é b", k=n)) for n in (60, 99, 100, 3000, 9000)]
    rows = [(i * 7 - 50, f"http://made.up/{i}", rng.choice(shared) if rng.random() < 0.4 else "".join(rng.choices("<p> abc", k=rng.randrange(4000))))
            for i in range(300)]
    rows += [(5000, None, None), (5001, "http://made.up/a b\r\nX: é", ""), (5002, "", "x" * 2_000_000), (None, "u", shared[4]), (None, None, "only here " * 20)]
    return [(*r, "d", 1) for r in rows]


def test_archives_give_back_every_page(spark, scratch):
    rows = made_up_pages(random.Random(3))
    files = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch}/a", range_bytes=1 << 18, file_bytes=1 << 13)
    assert files.count() > 12
    got = read_archives(spark, f"{scratch}/a").collect()
    expected, owner = set(), {}
    for page, _, html, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (html or "").encode()
        first = owner.setdefault(data, page) if len(data) >= 100 else page
        expected.add((page, len(data), hashlib.sha256(data).hexdigest(), "response" if first == page else "revisit", None if first == page else first))
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected and len(got) == len(rows)
    html, urls = {r[0]: (r[2] or "").encode() for r in rows}, {r[0]: r[1] for r in rows}
    for r in got:
        assert r.payload is None if r.record_type == "revisit" else r.page_id is None or r.payload == html[r.page_id]
        assert r.page_id is None or r.url == (urls[r.page_id] and quote(urls[r.page_id], safe=":/")) or not urls[r.page_id]


def test_the_same_pages_give_the_same_files(spark, scratch):
    pages = spark.createDataFrame(made_up_pages(random.Random(4)), SCHEMA)
    options = {"range_bytes": 1 << 18, "file_bytes": 1 << 13}
    one, two = (sorted(map(tuple, write_archives(pages.repartition(n), f"{scratch}/{n}", **options).collect())) for n in (2, 7))
    assert one == two
    for name, records, size, digest, *_ in one:
        with open(f"{scratch}/2/{name}", "rb") as file:
            data = file.read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (size, digest)
        with gzip.open(f"{scratch}/2/{name}") as stream:
            assert len(list(records_of(stream))) == records + 1
    assert not [n for n in os.listdir(f"{scratch}/2") if n.startswith("trial")]
    with pytest.raises(FileExistsError):
        write_archives(pages, f"{scratch}/2")


def test_repeated_ids_and_empty_tables(spark, scratch):
    page = "made up " * 20
    rows = [(1, "b", page), (1, "a", page), (1, "a", page), (1, "a", "short"), (1, "a", "short"), (2, "c", page), (None, "n", "null " * 30), (None, "n", "null " * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/r")
    got = sorted(((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(spark, f"{scratch}/r").collect()), key=str)
    assert got == sorted([(1, "a", "response", None, 160), (1, "a", "revisit", 1, 160), (1, "b", "revisit", 1, 160), (1, "a", "response", None, 5),
                          (1, "a", "response", None, 5), (2, "c", "revisit", 1, 160), (None, "n", "response", None, 150), (None, "n", "revisit", None, 150)], key=str)
    assert write_archives(pages.limit(0), f"{scratch}/none").count() == 0
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_record_names_hold_the_page_id():
    for page in (None, 0, 1, -1, (1 << 63) - 1, -(1 << 63)):
        assert page_of(record_id(page, "f" * 64, 3)) == page
    assert len({record_id(p, d * 64, c) for p in (None, 0, 1) for d in "0f" for c in (0, 1)}) == 12
