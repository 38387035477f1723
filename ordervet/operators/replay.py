"""Verdicts in arrival order, under the stream job's rule for closed sessions.

The batch fraud check sorts each customer's orders by event time and drops
nothing. The stream job instead sees orders in arrival order and drops an order
whose session has already closed: a session is open while its end is at least
``stream time - gap``, and closed sessions never change.

At any time a customer has at most one open session: two sessions lie more than
a gap apart, so the earlier one has closed. That turns the replay into scans:

1. An order finds no open session if all earlier orders of its customer lie
   before the close limit. It then starts a piece: a new session if it is on time
   itself, else it is dropped and stands alone.
2. Every on-time order of a piece belongs to its session, and so does every late
   one after the session's opening order in event time.
3. Only late orders from before the opening one are judged in turn, as each can
   move the session's start back. Their number depends on how late orders
   arrive, not on how long the session lasts.
4. Totals are running sums.

Orders are shuffled once by customer, and plain windows do all of this, except for
the few sessions with orders of step 3. Customers with very many orders are split: their
scans run over blocks of positions (see ``prefix_max`` and ``session_scan``), so no task
holds a long session. A run can start from the open sessions of an earlier one, which
stand for all that happened before.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.config import written
from ordervet.operators.changelog import TOMBSTONE, UPSERT
from ordervet.operators.clock import DEFAULT_BLOCK, prefix_max, stream_clock
from ordervet.operators.orders import created_orders
from ordervet.operators.sessions import IN_ONE_TASK, crowded_groups, in_groups, nan_safe_verdict, session_scan, to_micros

#: One row for each customer with an open session; times in microseconds.
OPEN_SESSIONS = "customerId string, start_us long, end_us long, total double"
SESSION_CHANGES = ("customerId string, seq long, session_start timestamp, session_end timestamp, "
                   "op string, orderId string, total double")
#: Position of a stored session: before all orders.
_STORED = -1
_ENDLESS = timedelta(days=10**7)
_AMOUNT = "if(accepted, value, 0D)"
_BEFORE_OPENING = "us < opened_us AND seq != piece"


def _closed_to(gap_us: int):
    """Positions of late orders that lie more than a gap before their session."""
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece, start = None, 0
        for rows in batches:
            dropped = []
            for customer, at, opened, seq, us, on_time in zip(
                    *(rows[c] for c in ("customerId", "piece", "opened_us", "seq", "us", "on_time"))):
                if (customer, at) != piece:
                    piece, start = (customer, at), opened
                if on_time or us >= start - gap_us:
                    start = min(start, us)
                else:
                    dropped.append((customer, seq))
            yield pd.DataFrame(dropped, columns=["customerId", "seq"])
    return judge


def _pieces(rows: DataFrame, gap_us: int, block: int | None) -> DataFrame:
    """Add whether each order is on time, its piece and the start of the piece's opening order.

    ``block`` is for ``prefix_max``.
    """
    rows = (prefix_max(rows, ["customerId"], "seq", "us", "_seen", block)
            .withColumn("_close", F.greatest("clock_us", "_seen", "us") - gap_us)
            .withColumn("on_time", F.col("us") >= F.col("_close"))
            .withColumn("_opener", F.expr("""if(_seen IS NULL OR _seen < _close,
                struct(seq AS piece, if(on_time, start_us, NULL) AS opened_us), NULL)"""))
            .drop("clock_us", "_close", "_seen"))
    if block is not None:
        rows = written(rows, "openers")
    rows = prefix_max(rows, ["customerId"], "seq", "_opener", "_piece", block, own=True)
    return rows.select("customerId", "seq", "id", "us", "start_us", "value", "on_time", "_piece.*")


def _without_closed(pieces: DataFrame, gap_us: int) -> DataFrame:
    """Add ``accepted``, after judging late orders from before the opening one in turn."""
    dropped = written(pieces.where(_BEFORE_OPENING)
                      .select("customerId", "piece", "opened_us", "seq", "us", "on_time")
                      .repartition("customerId", "piece").sortWithinPartitions("customerId", "piece", "seq")
                      .mapInPandas(_closed_to(gap_us), "customerId string, seq long").distinct(), "dropped")
    return pieces.join(dropped.withColumn("_dropped", F.lit(True)), ["customerId", "seq"], "left").withColumn(
        "accepted", F.expr("opened_us IS NOT NULL AND _dropped IS NULL"))


def _summed(rows: DataFrame) -> DataFrame:
    """Add the running ``total`` of each piece and ``order_no``, with each piece in one task."""
    in_piece = Window.partitionBy("customerId", "piece").orderBy("seq")
    upto = in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("total", F.sum(F.expr(_AMOUNT)).over(upto)).withColumn(
        "order_no", F.row_number().over(in_piece))


def judge_arrivals(orders: DataFrame, gap: timedelta = schemas.SESSION_GAP,
                   limit: float = schemas.FRAUD_LIMIT, opened: DataFrame | None = None,
                   in_one_task: int = IN_ONE_TASK, crowded: list[int] | None = None) -> DataFrame:
    """Judge orders in the order of ``seq``, which is not negative.

    ``orders`` has ``customerId``, ``seq``, ``id``, ``us`` (event time), ``value``
    and ``clock_us``, the stream time so far as other customers tell it, or null.
    ``opened`` holds open sessions from before (see ``OPEN_SESSIONS``), one for a
    customer at most. Customers with more than ``in_one_task`` rows are split over tasks.

    Returns a row for each order, with ``accepted``, ``total`` and
    ``validationResult``, and one for each stored session, with ``seq`` -1. The
    other columns are for ``open_sessions``.
    """
    gap_us = to_micros(gap)
    rows = orders.select("customerId", "seq", "id", "us", F.col("us").alias("start_us"), "value", "clock_us")
    if opened is not None:
        rows = rows.unionByName(opened.select(
            "customerId", F.lit(_STORED).cast("long").alias("seq"), F.lit(None).cast("string").alias("id"),
            F.col("end_us").alias("us"), "start_us", F.col("total").alias("value"), F.lit(None).cast("long").alias("clock_us")))
    if crowded is None:
        rows = written(rows, "arrivals")
        crowded = crowded_groups(rows, in_one_task=in_one_task)

    light = _pieces(rows.where(~in_groups(crowded)) if crowded else rows, gap_us, None)
    whole = Window.partitionBy("customerId", "piece").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    light = _summed(light.withColumn("accepted", F.expr("opened_us IS NOT NULL"))).withColumn(
        "settled", ~F.coalesce(F.max(F.expr(_BEFORE_OPENING)).over(whole), F.lit(False)))
    light = written(light.withColumns({c: F.expr(f"if(settled, NULL, {c})") for c in ("value", "opened_us")}), "pieces")
    unsettled = light.where("NOT settled").drop("accepted", "total", "order_no")
    parts = [light.where("settled"), _summed(_without_closed(unsettled, gap_us))]
    if crowded:
        heavy = written(_pieces(rows.where(in_groups(crowded)), gap_us, DEFAULT_BLOCK), "pieces")
        heavy = (_without_closed(heavy, gap_us)
                 .withColumn("_amount", F.expr(_AMOUNT))
                 .withColumn("session", F.struct("customerId", "piece"))
                 .withColumn("_at", F.timestamp_micros("seq")))
        parts.append(session_scan(heavy, _ENDLESS, "session", "_at", amount="_amount", limit=limit,
                                  bucket=timedelta(microseconds=DEFAULT_BLOCK)))
    return reduce(DataFrame.unionByName, [part.select(
        "customerId", "seq", F.col("id").alias("orderId"), "accepted",
        F.expr("if(accepted, total, NULL)").alias("total"),
        "piece", F.col("order_no").cast("long").alias("order_no"), "start_us", "us") for part in parts]).withColumn(
        "validationResult", nan_safe_verdict(F.col("total"), limit))


def open_sessions(judged: DataFrame, clock_us: int, gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """What ``judge_arrivals`` leaves open at a stream time, as input for its next run."""
    ends = judged.where("accepted").groupBy("customerId", "piece").agg(
        F.min("start_us").alias("start_us"), F.max("us").alias("end_us"), F.max_by("total", "order_no").alias("total"))
    return ends.where(F.col("end_us") >= clock_us - to_micros(gap)).drop("piece")


def session_changes(judged: DataFrame) -> DataFrame:
    """How judged arrivals change the session table (see ``SESSION_CHANGES``).

    Each accepted order gives an upsert of its session's window with the total so
    far. If it moves the window's start or end, a tombstone of the window before
    comes first, with the same ``seq``. Dropped orders change nothing.
    """
    keys = ["customerId", "piece"]
    rows = judged.where("accepted").withColumn("_back", -F.col("start_us"))
    rows = prefix_max(prefix_max(rows, keys, "order_no", "us", "_end"), keys, "order_no", "_back", "_back_before")
    rows = rows.where(F.col("seq") != _STORED).selectExpr(
        "*", "-_back_before AS _start", "least(start_us, -_back_before) AS _new_start", "greatest(us, _end) AS _new_end")
    changes = F.expr(f"""filter(array(
        struct('{TOMBSTONE}' AS op, _start AS start, _end AS end, string(NULL) AS orderId, double(NULL) AS total),
        struct('{UPSERT}' AS op, _new_start AS start, _new_end AS end, orderId, total)),
        c -> c.op = '{UPSERT}' OR _start != _new_start OR _end != _new_end)""")
    return rows.select("customerId", "seq", F.explode(changes).alias("c")).select(
        "customerId", "seq", F.timestamp_micros("c.start").alias("session_start"),
        F.timestamp_micros("c.end").alias("session_end"), "c.op", "c.orderId", "c.total")


def late_order_replay(events: DataFrame, gap: timedelta = schemas.SESSION_GAP,
                      limit: float = schemas.FRAUD_LIMIT) -> DataFrame:
    """Each Created order replayed in arrival order: accepted or dropped,
    its running session total and verdict."""
    orders = created_orders(events).withColumn("us", F.unix_micros("ts"))
    orders = orders.join(stream_clock(orders).select("seq", "clock_us"), "seq")
    return judge_arrivals(orders, gap, limit).select("seq", "orderId", "accepted", "total", "validationResult")
