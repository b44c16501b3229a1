"""Writing pages to WARC archives that come out the same whenever the same pages are written, and reading them.

1. The digests of all pages tell which payloads repeat. The page with the smallest id keeps the payload, the
   others refer to it.
2. Pages are dealt over ranges of ids and sorted. The ranges follow from the ids alone, not from how rows were
   dealt to tasks. The references travel in the same shuffle, each just before its page.
3. A task writes its range record by record, each compressed by itself, and starts a new file once one is full. A
   file has a temporary name until it is whole.
4. The list of files is written last. Readers go by it, so what a stopped job leaves behind is never read, and a
   task that runs again puts the same bytes under the same names.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote
from uuid import NAMESPACE_URL, UUID, uuid4, uuid5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import join_group_totals, write_shared
from courtline.llm.words import small_pieces

#: Payload bytes of a range, sampled ids for each, and the size at which a file is full.
RANGE_BYTES, SAMPLES, FILE_BYTES = 1 << 28, 32, 1 << 26

#: Smaller payloads are always written, since a reference would save nothing.
MIN_SHARED = 100

LAST = (1 << 63) - 1
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None, digest: str, copy: int) -> str:
    """The URN of a page's record: a free-form UUID that holds its id, some bits of the digest and a count."""
    n = (page_id is None) << 121 | (page_id or 0) % (1 << 64) << 57 | int(digest[:8], 16) >> 7 << 32 | copy
    return f"<{UUID(int=n >> 74 << 80 | 8 << 76 | (n >> 62) % (1 << 12) << 64 | 2 << 62 | n % (1 << 62)).urn}>"


def page_of(urn: str) -> int | None:
    """The page id in a record's URN."""
    value = UUID(urn.strip("<>")).int
    n = value >> 80 << 74 | (value >> 64) % (1 << 12) << 62 | value % (1 << 62)
    page = (n >> 57) % (1 << 64)
    return None if n >> 121 else page - (page >> 63 << 64)


def member(kind: str, urn: str, date: str, block: bytes, **more: str | None) -> bytes:
    """One record, compressed."""
    head = {"WARC-Type": kind, "WARC-Record-ID": urn, "WARC-Date": date, **{k.replace("_", "-"): v for k, v in more.items() if v is not None},
            "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Files:
    """Archive files of one task, each under a temporary name until it is whole."""

    def __init__(self, folder: str, trial: str, file_bytes: int, date: str):
        self.store, self.root = open_store(folder)
        self.trial, self.most, self.date = f"{self.root}/{trial}/{TaskContext.get().taskAttemptId()}", file_bytes, date
        self.range, self.number, self.out, self.done = -1, 0, None, []

    def add(self, part: int, page_id: int | None, record: bytes) -> None:
        if part != self.range:
            self.close()
            self.range, self.number = part, 0
        elif self.size + len(record) > self.most:
            self.close()
        if not self.out:
            self.name = f"{part:06d}-{self.number:06d}.warc.gz"
            self.number += 1
            self.out, self.hash, self.size, self.records, self.first = self.store.open_output_stream(self.trial), sha256(), 0, 0, page_id
            self._write(member("warcinfo", f"<{uuid5(NAMESPACE_URL, self.name).urn}>", self.date, b"format: WARC File Format 1.1\r\n",
                               WARC_Filename=self.name, Content_Type="application/warc-fields"))
        self._write(record)
        self.records, self.last = self.records + 1, page_id

    def _write(self, record: bytes) -> None:
        self.out.write(record)
        self.hash.update(record)
        self.size += len(record)

    def close(self) -> None:
        if self.out:
            self.out.close()
            final = f"{self.root}/{self.name}"
            if self.store.get_file_info(final).type == fs.FileType.File:
                self.store.delete_file(final)  # from an earlier try of this task
            self.store.move(self.trial, final)
            self.done.append((self.name, self.records, self.size, self.hash.hexdigest(), self.first, self.last))
            self.out = None


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")


def _bounds(facts: DataFrame, range_bytes: int) -> np.ndarray:
    """Page ids at which new ranges begin, from a sample of ids that their hashes choose."""
    n, size = facts.agg(F.count("page_id"), F.sum("size")).first()
    ranges = (size or 0) // range_bytes + 1
    every = max(n // (ranges * SAMPLES), 1)
    sample = facts.select("page_id").where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).dropna().distinct().toArrow()
    ids = np.sort(sample["page_id"].to_numpy())  # some SAMPLES for each range
    return np.unique(ids[len(ids) * np.arange(1, ranges) // ranges]) if len(ids) else ids


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "2000-01-01T00:00:00Z",
    range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for every page to the new ``folder``, and return the list of files.

    Pages with equal payloads of ``MIN_SHARED`` bytes or more are written once, for the smallest id; the others
    become revisit records. Null ids come last. Rows that repeat an id get a record each. A null payload is an
    empty one, and a page without address a record without target. ``date`` stands in every record. An empty
    table gives an empty list. All rows of one id are written by one task.
    """
    spark = pages.sparkSession
    store, root = open_store(folder)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} exists already")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("html"))
    facts = write_shared(rows.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").cast("long").alias("size")), "page-digests")
    owners = join_group_totals(facts.where(F.col("size") >= MIN_SHARED), "digest", "page_id", {"owner": (F.min("page_id"), "min")})
    links = write_shared(owners.where(~F.col("page_id").eqNullSafe(F.col("owner"))).select("page_id", "digest", "owner").distinct(), "page-links")
    bounds = _bounds(facts, range_bytes)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32))

    both = rows.withColumns({"digest": F.sha2("html", 256), "owner": F.lit(None).cast("long")}).unionByName(links, allowMissingColumns=True)
    dealt = both.withColumn("range", range_of(F.coalesce("page_id", F.lit(LAST)))).repartitionById(len(bounds) + 1, "range")
    ordered = dealt.sortWithinPartitions("range", F.col("page_id").asc_nulls_last(), "digest", F.col("html").isNotNull(), "url")
    trial = f"trial-{uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(folder, trial, file_bytes, date)
        files.store.create_dir(f"{files.root}/{trial}")
        seen, copy, owner = None, 0, None
        for piece in small_pieces(batches, "html"):
            for page, address, content, digest, found, part in zip(*(c.to_pylist() for c in piece.columns), strict=True):
                if (page, digest) != seen:
                    seen, copy, owner = (page, digest), 0, page
                if content is None:
                    owner = found
                    continue
                first = len(content) < MIN_SHARED or (owner == page and not copy)
                head = HTTP_HEAD.format(len(content)).encode()
                files.add(part, page, member(
                    "response" if first else "revisit", record_id(page, digest, copy), date, head + content if first else head,
                    WARC_Target_URI=None if address is None else quote(address, safe="!#$%&'()*+,/:;=?@[]~"),
                    WARC_Payload_Digest=f"sha256:{digest}", WARC_Refers_To=None if first else record_id(owner, digest, 0),
                    WARC_Profile=None if first else SAME_PAYLOAD, Content_Type="application/http; msgtype=response",
                ))
                copy += 1
        files.close()
        columns = list(zip(*files.done, strict=True)) or [[]] * 6
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["file", "records", "bytes", "sha256", "first_page", "last_page"])

    schema = "file string, records long, bytes long, sha256 string, first_page long, last_page long"
    ordered.select("page_id", "url", "html", "digest", "owner", "range").mapInArrow(write, schema).write.parquet(f"{folder}/files")
    if store.get_file_info(f"{root}/{trial}").type == fs.FileType.Directory:
        store.delete_dir(f"{root}/{trial}")  # what lost tasks left
    return spark.read.schema(schema).parquet(f"{folder}/files")


def records_of(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record; a block that does not fit its digest is an error."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(head["Content-Length"]))
        if head["WARC-Block-Digest"] != f"sha256:{sha256(block).hexdigest()}" or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        yield head, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All page records of the archives that ``write_archives`` put in ``folder``; a revisit has no payload."""
    files = spark.read.parquet(f"{folder}/files").select("file")
    schema = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            rows, held = [], 0
            with gzip.open(store.open_input_stream(f"{root}/{name}", compression=None)) as stream:
                for head, block in records_of(stream):
                    if head["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    link = head.get("WARC-Refers-To")
                    rows.append((page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], head["WARC-Payload-Digest"][7:],
                                 size, link and page_of(link), None if link else payload))
                    held += len(payload)
                    if held > 1 << 24 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return files.repartition(max(files.count(), 1)).mapInArrow(read, schema)
