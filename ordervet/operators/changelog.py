"""Changelogs: session tables as change streams, and change streams as tables.

A keyed table and its changelog are two views of the same data. A changelog
row either sets a key's value (upsert) or deletes it (tombstone). Applying a
changelog keeps, per key, the change with the highest change number; the
operation is associative, so a table restored from any prefix of the changes
and then updated with the rest equals the table restored from all of them.
Every step is a keyed aggregate, combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordervet.operators.sessions import to_micros
from ordervet.schemas import SESSION_GAP

UPSERT = "upsert"
TOMBSTONE = "tombstone"
SESSION_KEY = ("customerId", "session_start", "session_end")


def session_changelog(scanned: DataFrame, key: str = "customerId",
                      order_id: str = "id", time: str = "ts") -> DataFrame:
    """The session table's change stream, from ``session_scan(changes=True)``.

    Each order emits an upsert of its session window ``[start, ts]`` carrying
    its id and running total. An order that moves the session end first
    emits a tombstone for the window it replaces, ``[start, previous ts]``.
    """
    upsert = F.struct(F.lit(UPSERT).alias("op"),
                      F.col("change_no").alias("change_no"),
                      F.col("session_start").alias("session_start"),
                      F.col(time).alias("session_end"),
                      F.col(order_id).alias("orderId"),
                      F.col("total").alias("total"))
    tomb = F.struct(F.lit(TOMBSTONE).alias("op"),
                    (F.col("change_no") - 1).alias("change_no"),
                    F.col("session_start").alias("session_start"),
                    F.col("prev_ts").alias("session_end"),
                    F.lit(None).cast("string").alias("orderId"),
                    F.lit(None).cast("double").alias("total"))
    changes = F.when(F.col("tombstone"), F.array(tomb, upsert)).otherwise(
        F.array(upsert))
    return (scanned.select(key, "seq", F.explode(changes).alias("c"))
            .select(key, "c.change_no", "seq", "c.session_start",
                    "c.session_end", "c.op", "c.orderId", "c.total"))


def apply_changelog(changes: DataFrame, table: DataFrame | None = None,
                    key: Sequence[str] = SESSION_KEY,
                    order: str = "change_no",
                    values: Sequence[str] = ("orderId", "total")) -> DataFrame:
    """Materialize a changelog into a keyed table.

    ``table`` is an earlier result of this function (with its ``order``
    column) to continue from. Per key the latest change wins: an upsert sets
    the values, a tombstone deletes the key.
    """
    cols = [*key, order, "op", *values]
    stream = changes.select(*cols)
    if table is not None:
        stream = stream.unionByName(
            table.select(*key, order, F.lit(UPSERT).alias("op"), *values))
    latest = stream.groupBy(*key).agg(
        F.max_by(F.struct("op", *values, order), F.col(order)).alias("_last"))
    return (latest.where(F.col("_last.op") == UPSERT)
            .select(*key, *[F.col(f"_last.{v}").alias(v) for v in values],
                    F.col(f"_last.{order}").alias(order)))


def latest_by_key(messages: DataFrame, key: str, order: Sequence[str],
                  values: Sequence[str], deleted: str) -> DataFrame:
    """Last-writer-wins table of a keyed stream; ``deleted`` marks tombstones.

    Messages are ordered per key by ``order``; the last one decides whether
    the key holds its values or is removed.
    """
    latest = messages.groupBy(key).agg(F.max_by(
        F.struct(F.col(deleted).alias("_deleted"), *values),
        F.struct(*order)).alias("_last"))
    return (latest.where(~F.col("_last._deleted"))
            .select(key, *[F.col(f"_last.{v}").alias(v) for v in values]))


def merge_partial_sessions(partials: DataFrame,
                           gap: timedelta = SESSION_GAP,
                           key: str = "customerId") -> DataFrame:
    """Merge stored partial session aggregates into whole sessions.

    Input columns: ``key, session_start, session_end, order_count, total,
    last_order, last_seq``. Partials of one customer, sorted by start, join
    one group while a partial starts at most ``gap`` after the largest end
    seen so far in the group. Totals add up (NaN if any is NaN) and the
    group keeps the last order and ``last_seq`` of the partial with the largest
    ``(session_end, last_seq)``, so results can be merged again.

    The window runs per customer over partial sessions, not orders; the
    sessions of one source lie more than ``gap`` apart, so their number per
    customer is bounded by the time span over the gap times the sources.
    """
    gap_us = to_micros(gap)
    by_start = Window.partitionBy(key).orderBy("session_start", "session_end")
    seen_end = F.max(F.unix_micros("session_end")).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = seen_end.isNull() | (F.unix_micros("session_start") - seen_end > gap_us)
    grouped = (partials
               .withColumn("_opens", opens.cast("long"))
               .withColumn("_group", F.sum("_opens").over(
                   by_start.rowsBetween(Window.unboundedPreceding,
                                        Window.currentRow))))
    return (grouped.groupBy(key, "_group")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"),
                 F.sum("order_count").alias("order_count"),
                 F.sum("total").alias("total"),
                 F.max_by(F.struct("last_order", "last_seq"), F.struct("session_end", "last_seq")).alias("_last"))
            .select(key, "session_start", "session_end", "order_count", "total", "_last.*"))
