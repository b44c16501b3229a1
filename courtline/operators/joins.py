"""Join and keep-first building blocks that hold up on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key in the given order (null keys group together).

    Written as ``min(struct(order..., row...))`` per key rather than a ranking window, so
    the work is a partial aggregation: a key holding a large share of the rows is
    pre-reduced on every mapper before the shuffle instead of landing whole in one task.
    Ties on the order columns go to the smallest remaining values, so the choice is
    deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    won = df.groupBy(*keys).agg(F.min(packed).alias("_w"))
    return won.select(*keys, *[F.col("_w")[c].alias(c) for c in rest]).select(*df.columns)


def last_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the last row per key in the given order; see ``first_per_key``."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    won = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return won.select(*keys, *[F.col("_w")[c].alias(c) for c in rest]).select(*df.columns)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in a total order without a single-partition window.

    The rows are range-partitioned and sorted; each row's index inside its partition
    comes from ``monotonically_increasing_id`` and each partition's offset from a tiny
    per-partition count table (one row per partition, so broadcasting it is bounded).
    The order must be total (break ties with a unique column) for positions to be stable.
    """
    from courtline.session import shared_dir

    shared_dir(df.sparkSession)
    # Checkpointed so that the counts and the rows see the very same partitions.
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) + 1
    )
    return out.drop("_pid", "_mid", "_off")
