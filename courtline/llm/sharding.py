"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every document hashes to a point of a ring, and the next virtual node clockwise names its shard.
A shard takes rows up to its capacity; the rest continue clockwise to the next node whose shard
has room. Capacities add up to the number of rows, so shard sizes differ by one row at most, and
only the overflow leaves the shard that the plain ring would give it.

The ring has a fixed number of points. Where each point's rows go is decided from the count per
point alone, which is all that ever reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import text_or_empty, write_shared

#: Points on the ring.
POINTS = 1 << 14


def ring_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard of the next virtual node clockwise, for every point of the ring."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            name = f"shard {shard} node {node}".encode()
            point = int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big") % POINTS
            nodes.setdefault(point, shard)
    owners, owner = [0] * POINTS, nodes[min(nodes)]
    for point in range(POINTS - 1, -1, -1):
        owner = nodes.get(point, owner)
        owners[point] = owner
    return owners


def place_points(counts: dict[int, int], owners: list[int], shards: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Runs ``(point, first rank, last rank, shard, slot of the first)`` that cover every row once.

    First each shard takes the rows of its own points, in ring order, while it has room. What
    overflows then continues clockwise.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards

    def take(point: int, rank: int, wanted: int, shard: int):
        n = min(wanted, room[shard] - used[shard])
        run = (point, rank, rank + n - 1, shard, used[shard])
        used[shard] += n
        return n, run

    overflow = []
    for point in sorted(counts):
        n, run = take(point, 0, counts[point], owners[point])
        if n:
            yield run
        if n < counts[point]:
            overflow.append((point, n))
    for point, rank in overflow:
        ahead = point
        while rank < counts[point]:
            ahead = (ahead + 1) % len(owners)
            n, run = take(point, rank, counts[point] - rank, owners[ahead])
            if n:
                yield run
            rank += n


def assign_shards(
    docs: DataFrame, shards: int = 24, virtual_nodes: int = 128, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most.

    ``size`` is the text's UTF-8 bytes plus eight; a null text has none and the checksum of the
    empty text. Slots count from 0 in each shard without gaps. Rows with equal id and text are
    interchangeable. An empty table gives an empty result.
    """
    rows = write_shared(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(text_or_empty(text)) + 8).cast("long").alias("size"),
            F.crc32(text_or_empty(text).cast("binary")).alias("text_crc32"),
        ).withColumn("point", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(POINTS)).cast("int")),
        "ring-points",
    )
    counts = {r["point"]: r["count"] for r in rows.groupBy("point").count().collect()}  # POINTS rows at most
    runs = rows.sparkSession.createDataFrame(
        list(place_points(counts, ring_owners(shards, virtual_nodes), shards)),
        "run_point int, first long, last long, shard int, start long",
    )
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("point").orderBy("doc_id", "text_crc32", "size")) - 1
    )
    # At most one run per point, and one more for each time a shard fills up or is passed.
    placed = ranked.join(
        F.broadcast(runs), (F.col("point") == F.col("run_point")) & F.col("rank").between(F.col("first"), F.col("last"))
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("start") + F.col("rank") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
