"""The stream clock: the latest event time seen so far in arrival order.

A stream processor judges lateness against the largest event time it has
seen, not against the wall clock. Given arrival positions, an order's stream
time is the running maximum of event time over all orders that arrived up to
and including it. That running maximum is computed in two levels: copies of
one message are combined first (they share position and time), then running
maxima inside fixed blocks of positions, plus the maximum of all earlier
blocks from a small per-block table. No task sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def stream_clock(orders: DataFrame, time: str = "ts", position: str = "seq",
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per arrival position: ``position, ts_us, copies, clock_us``.

    ``clock_us`` is the largest event time (microseconds) among orders at
    or before this position; ``copies`` is how many rows share the position.
    """
    per_pos = (orders.groupBy(position)
               .agg(F.max(F.unix_micros(F.col(time))).alias("ts_us"),
                    F.count(F.lit(1)).alias("copies"))
               .withColumn("_blk", F.expr(f"({position} - pmod({position}, {block})) "
                                          f"div {block}")))
    in_block = Window.partitionBy("_blk").orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_pos = per_pos.withColumn("_run", F.max("ts_us").over(in_block))
    blocks = per_pos.groupBy("_blk").agg(F.max("ts_us").alias("_bmax"))
    # One row per block of positions: a bounded table, ordered in one task.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.max("_bmax").over(earlier))
    out = per_pos.join(blocks.select("_blk", "_carry"), "_blk")
    return out.select(position, "ts_us", "copies",
                      F.greatest(F.col("_run"), F.coalesce(F.col("_carry"), F.col("_run")))
                      .alias("clock_us"))


def prefix_max(df: DataFrame, keys: list[str], position: str, value: str,
               out: str, block: int | None = DEFAULT_BLOCK, own: bool = False) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same keys strictly
    before this row's ``position`` (null if none), or up to it with ``own``.

    Two levels again: a window inside blocks of positions and a per-block
    table for what lies in earlier blocks, so a key with many rows is spread
    over many tasks. Where no key has many rows, ``block`` None saves the second
    level and its shuffles.
    """
    if block is None:
        return df.withColumn(out, F.max(value).over(Window.partitionBy(*keys).orderBy(position).rangeBetween(
            Window.unboundedPreceding, 0 if own else -1)))
    blk = F.expr(f"({position} - pmod({position}, {block})) div {block}")
    df = df.withColumn("_pblk", blk)
    in_block = Window.partitionBy(*keys, "_pblk").orderBy(position).rangeBetween(
        Window.unboundedPreceding, 0 if own else -1)
    df = df.withColumn("_pin", F.max(value).over(in_block))
    blocks = df.groupBy(*keys, "_pblk").agg(F.max(value).alias("_pb"))
    earlier = Window.partitionBy(*keys).orderBy("_pblk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_pcarry", F.max("_pb").over(earlier))
    df = df.join(blocks.select(*keys, "_pblk", "_pcarry"), [*keys, "_pblk"])
    return (df.withColumn(out, F.greatest(F.col("_pin"), F.col("_pcarry")))
            .drop("_pblk", "_pin", "_pcarry"))


def prefix_sum(df: DataFrame, keys: list[str], position: str, value: str,
               out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: sum of ``value`` over rows of the same keys at or before
    this row's ``position`` (ties by position all included)."""
    blk = F.expr(f"({position} - pmod({position}, {block})) div {block}")
    # Rows without a position are in no block. Said here, both branches read the same rows, and Spark reads them once.
    df = df.withColumn("_sblk", blk).where("_sblk IS NOT NULL")
    in_block = Window.partitionBy(*keys, "_sblk").orderBy(position).rangeBetween(
        Window.unboundedPreceding, 0)
    df = df.withColumn("_sin", F.sum(value).over(in_block))
    blocks = df.groupBy(*keys, "_sblk").agg(F.sum(value).alias("_sb"))
    earlier = Window.partitionBy(*keys).orderBy("_sblk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_scarry", F.coalesce(F.sum("_sb").over(earlier), F.lit(0)))
    df = df.join(blocks.select(*keys, "_sblk", "_scarry"), [*keys, "_sblk"])
    return (df.withColumn(out, F.col("_scarry") + F.col("_sin"))
            .drop("_sblk", "_sin", "_scarry"))


def ranked_positions(events: DataFrame, position: str = "seq") -> DataFrame:
    """Distinct positions with their ``rank``, from 0."""
    places = events.select(position).distinct().withColumn("_one", F.lit(1))
    return prefix_sum(places, [], position, "_one", "rank").select(position, (F.col("rank") - 1).alias("rank"))
