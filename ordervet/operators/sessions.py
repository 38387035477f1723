"""Customer activity sessions and running session totals.

A customer's orders, sorted by ``(ts, seq)``, form sessions: an order opens a
new session when its ``ts`` lies more than ``gap`` after the previous order's;
exactly ``gap`` stays in. Each order carries the running total of
``quantity * price`` over its session up to and including itself.

How the work is split
---------------------
A per-customer window would send every order of one customer to one task, and
a single customer can hold a large share of all orders. Instead each
customer's timeline is cut into buckets of width ``bucket <= gap``. Because
two orders of the same bucket are at most ``bucket <= gap`` apart, a session
can only open at the first timestamp of a bucket, so every bucket lies wholly
inside one session. That gives two levels:

1. Rows are hash-partitioned by ``(customer, bucket)``; a window inside each
   bucket gives the in-bucket running sum, rank and previous timestamp.
2. A per-bucket aggregate (one row per busy bucket, combined map-side
   before it is shuffled).
   A window over the buckets of each customer finds which buckets open a
   session, numbers the sessions and gives each bucket the total of the
   earlier buckets of its session. That table is bounded by the customer's
   time span divided by the bucket width, not by the number of orders.

Joining the bucket table back on ``(customer, bucket)`` keeps the rows where
they are (they are already partitioned on the join key); only the small
bucket table moves. The whole scan shuffles the orders once; the other
exchanges carry bucket aggregates.

Totals are summed in ``(ts, seq)`` order inside a bucket and bucket by bucket
across a session. With fractional values that can differ from one sum in order
by a rounding error, which decides a verdict if the total lies at the limit. The
bucket table bounds this error and shows which buckets can hold a total so close
to the limit. Only the orders up to the last such bucket of a session are summed
again, all in order; a session is usually past the limit after a few orders.

Most customers have few orders, though, and then the bucket table is as long as
the orders. A caller that has counted them (``crowded_groups``) can have only the
customers with very many orders cut into buckets. All others are scanned by plain
windows, after one shuffle by customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordervet.schemas import FRAUD_LIMIT, SESSION_GAP

_US = timedelta(microseconds=1)
DEFAULT_BUCKET = timedelta(minutes=1)
#: Customers with fewer rows than this can be scanned in one task each.
IN_ONE_TASK = 200_000
_GROUPS = 1 << 16

# Columns added by session_scan.
SCAN_COLUMNS = [
    "session_no", "session_start", "session_end", "total", "opens",
    "prev_ts", "order_no", "session_orders", "session_total",
]


def to_micros(span: timedelta) -> int:
    return span // _US


def _bucket_width(gap: timedelta, bucket: timedelta | None) -> int:
    gap_us = to_micros(gap)
    if gap_us < 0:
        raise ValueError("gap must not be negative")
    width = to_micros(bucket) if bucket is not None else min(
        gap_us, to_micros(DEFAULT_BUCKET))
    width = max(width, 1)
    if gap_us and width > gap_us:
        raise ValueError("bucket must not be wider than the session gap")
    if gap_us == 0:
        width = 1
    return width


def in_groups(groups: Sequence[int], key: str = "customerId") -> Column:
    """Whether a customer is in one of the groups that ``crowded_groups`` found."""
    return _group(key).isin(list(groups))


def _group(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_GROUPS))


def crowded_groups(rows: DataFrame, key: str = "customerId", in_one_task: int = IN_ONE_TASK) -> list[int]:
    """Groups of customers with more rows than one task should scan.

    Customers are counted in groups by hash, so the counts stay small however many
    customers there are. At most one group for each ``in_one_task`` rows is returned.
    """
    counts = rows.groupBy(_group(key).alias("customers")).count()
    return [row.customers for row in counts.where(F.col("count") > in_one_task).collect()]


def _scan_whole(orders: DataFrame, gap_us: int, key: str, time: str, order: Sequence[str], amount: str) -> DataFrame:
    """``session_scan`` with all orders of a customer in one task."""
    unbounded, current = Window.unboundedPreceding, Window.currentRow
    by_customer = Window.partitionBy(key).orderBy("_us", *order)
    rows = (orders
            .withColumn("_us", F.unix_micros(F.col(time)))
            .withColumn("_prev", F.lag("_us").over(by_customer))
            .withColumn("order_no", F.row_number().over(by_customer).cast("long"))
            .withColumn("opens", F.col("_prev").isNull() | ((F.col("_us") - F.col("_prev")) > gap_us))
            .withColumn("session_no", F.sum(F.col("opens").cast("long")).over(
                by_customer.rowsBetween(unbounded, current))))
    by_session = Window.partitionBy(key, "session_no").orderBy("_us", *order)
    whole = by_session.rowsBetween(unbounded, Window.unboundedFollowing)
    return (rows
            .withColumn("total", F.sum(amount).over(by_session.rowsBetween(unbounded, current)))
            .withColumn("session_start", F.timestamp_micros(F.min("_us").over(whole)))
            .withColumn("session_end", F.timestamp_micros(F.max("_us").over(whole)))
            .withColumn("session_orders", F.count(F.lit(1)).over(whole))
            .withColumn("session_total", F.sum(amount).over(whole))
            .withColumn("prev_ts", F.timestamp_micros(F.when(~F.col("opens"), F.col("_prev"))))
            .drop("_us", "_prev"))


def _near_limit(limit: float) -> Column:
    """Whether a running total within the bucket can be on either side of the limit.

    Two ways to add n values differ by less than n * 2**-51 times the sum of their
    sizes. Sums of whole numbers are exact. With a single order in the bucket its total
    is known; else it lies between those with only the negative and only the positive
    values added.
    """
    return F.expr(f"""_fraction_upto = 1 AND if(_brows = 1,
        abs(_from + _bfinite - {limit}D) <= _slack,
        _from + (_bfinite - _bsize) / 2 - _slack <= {limit}D
        AND _from + (_bfinite + _bsize) / 2 + _slack >= {limit}D)""")


def session_scan(orders: DataFrame, gap: timedelta = SESSION_GAP,
                 key: str = "customerId", time: str = "ts",
                 order: Sequence[str] = ("seq",), amount: str = "value",
                 last: Sequence[str] | None = None,
                 bucket: timedelta | None = None,
                 changes: bool = False, limit: float | None = FRAUD_LIMIT,
                 crowded: Sequence[int] | None = None) -> DataFrame:
    """Assign each order its session and running session total.

    Adds, per order:

    - ``session_no``: 1 for the customer's earliest session, then 2, 3, ...
    - ``session_start`` / ``session_end``: first and last order time of the
      session (no gap added).
    - ``total``: running sum of ``amount`` over the session, this order
      included; NaN persists to the session's later orders.
    - ``opens``: the order opens its session.
    - ``prev_ts``: time of the previous order of the same session, null for
      an opener.
    - ``order_no``: position of the order among the customer's orders.
    - ``session_orders`` / ``session_total``: the final count and total.

    With ``changes``, also (at the cost of a distinct count per bucket):

    - ``tombstone``: the order moves the session end, so the session table
      replaces the window ``[session_start, prev_ts]``.
    - ``change_no``: number of the upsert this order causes in the
      customer's session changelog (its tombstone, if any, is one less).

    ``limit`` is the total at which orders are judged: near it, ``total`` is the
    sum in order to the last bit. None leaves that out.

    When ``last`` names columns, the result also has ``session_last``, the
    struct of those columns from the session's last order.

    ``crowded`` names the groups of customers that are too large for one task (see
    ``crowded_groups``); all others are then scanned whole. Without it, or with
    ``changes`` or ``last``, all customers are cut into buckets.
    """
    gap_us = to_micros(gap)
    width = _bucket_width(gap, bucket)
    if crowded is not None and not changes and not last:
        scan = {"key": key, "time": time, "order": order, "amount": amount}
        if not crowded:
            return _scan_whole(orders, gap_us, **scan)
        split = in_groups(crowded, key)
        return _scan_whole(orders.where(~split), gap_us, **scan).unionByName(
            session_scan(orders.where(split), gap, bucket=bucket, limit=limit, **scan))
    unbounded, current = Window.unboundedPreceding, Window.currentRow

    based = (orders
             .withColumn("_us", F.unix_micros(F.col(time)))
             .withColumn("_b", F.expr(f"(_us - pmod(_us, {width})) div {width}")))

    # Level 1: the orders, one shuffle on (customer, bucket).
    in_bucket = Window.partitionBy(key, "_b").orderBy("_us", *order)
    running = in_bucket.rowsBetween(unbounded, current)

    def placed(rows: DataFrame) -> DataFrame:
        rows = (rows
                .withColumn("_prev_in", F.lag("_us").over(in_bucket))
                .withColumn("_rank_in", F.row_number().over(in_bucket))
                .withColumn("_run_in", F.sum(amount).over(running)))
        if not changes:
            return rows
        return (rows
                .withColumn("_step_in", (F.col("_prev_in").isNotNull()
                                         & (F.col("_us") > F.col("_prev_in"))
                                         ).cast("long"))
                .withColumn("_steps_in", F.sum("_step_in").over(running)))

    # Level 2: one row per busy bucket, aggregated map-side before it moves.
    aggs = [F.min("_us").alias("_bmin"), F.max("_us").alias("_bmax"),
            F.count(F.lit(1)).alias("_brows"), F.sum(amount).alias("_bsum")]
    if changes:
        aggs.append((F.count_distinct("_us") - 1).alias("_bsteps"))
    if limit is not None:
        finite = F.expr(f"if(abs({amount}) < double('Infinity'), {amount}, 0D)")
        aggs += [F.sum(finite).alias("_bfinite"), F.sum(F.abs(finite)).alias("_bsize"),
                 F.max((finite != F.rint(finite)).cast("int")).alias("_bfraction")]
    if last:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in last]),
                             F.struct("_us", *order)).alias("_blast"))
    buckets = based.groupBy(key, "_b").agg(*aggs)

    by_customer = Window.partitionBy(key).orderBy("_b")
    before = by_customer.rowsBetween(unbounded, -1)
    buckets = (buckets
               .withColumn("_prev_bmax", F.lag("_bmax").over(by_customer))
               .withColumn("_opens", F.col("_prev_bmax").isNull()
                           | ((F.col("_bmin") - F.col("_prev_bmax")) > gap_us))
               .withColumn("session_no", F.sum(F.col("_opens").cast("long"))
                           .over(by_customer.rowsBetween(unbounded, current)))
               .withColumn("_rows_before", F.coalesce(
                   F.sum("_brows").over(before), F.lit(0))))
    if changes:
        buckets = (buckets
                   .withColumn("_btombs", F.col("_bsteps")
                               + F.when(F.col("_opens"), 0).otherwise(1))
                   .withColumn("_tombs_before", F.coalesce(
                       F.sum("_btombs").over(before), F.lit(0))))

    by_session = Window.partitionBy(key, "session_no").orderBy("_b")
    whole = by_session.rowsBetween(unbounded, Window.unboundedFollowing)
    buckets = (buckets
               .withColumn("_carry", F.sum("_bsum").over(
                   by_session.rowsBetween(unbounded, -1)))
               .withColumn("_s_start", F.min("_bmin").over(whole))
               .withColumn("_s_end", F.max("_bmax").over(whole))
               .withColumn("session_orders", F.sum("_brows").over(whole))
               .withColumn("session_total", F.sum("_bsum").over(whole)))
    keep = [key, "_b", "_opens", "_prev_bmax", "session_no", "_rows_before",
            "_carry", "_s_start", "_s_end", "session_orders", "session_total"]
    if limit is not None:
        upto = by_session.rowsBetween(unbounded, current)
        buckets = (buckets
                   .withColumn("_from", F.coalesce("_carry", F.lit(0.0)))
                   .withColumn("_fraction_upto", F.max("_bfraction").over(upto))
                   .withColumn("_slack", F.sum("_brows").over(upto)
                               * F.sum("_bsize").over(upto) * 2.0**-51)
                   .withColumn("_again", F.coalesce(F.col("_b") <= F.max(
                       F.when(_near_limit(limit), F.col("_b"))).over(whole), F.lit(False))))
        keep.append("_again")
    if changes:
        keep.append("_tombs_before")
    if last:
        keep.append(F.last("_blast").over(whole).alias("session_last"))
    buckets = buckets.select(*keep)

    first_in_bucket = F.col("_rank_in") == 1
    order_no = F.col("_rows_before") + F.col("_rank_in")
    prev_us = F.when(first_in_bucket, F.when(~F.col("_opens"),
                                             F.col("_prev_bmax"))
                     ).otherwise(F.col("_prev_in"))
    total = F.when(F.col("_carry").isNull(), F.col("_run_in")).otherwise(
        F.col("_carry") + F.col("_run_in"))

    if limit is None:
        out = placed(based).join(buckets, [key, "_b"]).withColumn("total", total)
    else:
        in_order = Window.partitionBy(key, "session_no").orderBy("_b", "_rank_in").rowsBetween(unbounded, current)
        again = (placed(based.join(buckets.where("_again"), [key, "_b"]))
                 .withColumn("total", F.sum(amount).over(in_order)))
        out = (placed(based).join(buckets.where("NOT _again"), [key, "_b"])
               .withColumn("total", total).unionByName(again))
    out = (out
           .withColumn("session_start", F.timestamp_micros("_s_start"))
           .withColumn("session_end", F.timestamp_micros("_s_end"))
           .withColumn("opens", first_in_bucket & F.col("_opens"))
           .withColumn("prev_ts", F.timestamp_micros(prev_us))
           .withColumn("order_no", order_no.cast("long")))
    if changes:
        tomb = F.when(first_in_bucket, ~F.col("_opens")).otherwise(
            F.col("_step_in") == 1)
        tombs_upto = (F.col("_tombs_before") + F.col("_steps_in")
                      + F.when(F.col("_opens"), 0).otherwise(1))
        out = (out.withColumn("tombstone", tomb)
               .withColumn("change_no", (order_no + tombs_upto).cast("long")))
    hidden = [c for c in out.columns if c.startswith("_")]
    return out.drop(*hidden)


def nan_safe_verdict(total: Column, limit: float) -> Column:
    """Fail at or above the limit, Pass below, null for a NaN total.

    Spark orders NaN above every number, so ``NaN >= limit`` would be true;
    the explicit NaN test keeps such orders out of both branches.
    """
    return (F.when(F.isnan(total) | total.isNull(), F.lit(None))
            .when(total >= F.lit(limit), F.lit("Fail"))
            .when(total < F.lit(limit), F.lit("Pass")))


def session_table(orders: DataFrame, gap: timedelta = SESSION_GAP,
                  key: str = "customerId", time: str = "ts",
                  order: Sequence[str] = ("seq",), amount: str = "value",
                  last: Sequence[str] = ("id", "customerId", "state", "product",
                                         "quantity", "price"),
                  bucket: timedelta | None = None) -> DataFrame:
    """One row per customer session: bounds, order count, total, last order.

    Works on bucket aggregates alone, so the orders themselves are only
    combined map-side and never shuffled row by row.
    """
    gap_us = to_micros(gap)
    width = _bucket_width(gap, bucket)
    unbounded, current = Window.unboundedPreceding, Window.currentRow
    based = (orders
             .withColumn("_us", F.unix_micros(F.col(time)))
             .withColumn("_b", F.expr(f"(_us - pmod(_us, {width})) div {width}")))
    buckets = based.groupBy(key, "_b").agg(
        F.min("_us").alias("_bmin"), F.max("_us").alias("_bmax"),
        F.count(F.lit(1)).alias("_brows"), F.sum(amount).alias("_bsum"),
        # The key columns come first, so the largest struct is the last order.
        F.max(F.struct(F.struct("_us", *order).alias("at"), F.struct(*[c for c in last if c != key]).alias("order")))
        .alias("_blast"))
    by_customer = Window.partitionBy(key).orderBy("_b")
    buckets = (buckets
               .withColumn("_prev_bmax", F.lag("_bmax").over(by_customer))
               .withColumn("_opens", F.col("_prev_bmax").isNull()
                           | ((F.col("_bmin") - F.col("_prev_bmax")) > gap_us))
               .withColumn("session_no", F.sum(F.col("_opens").cast("long"))
                           .over(by_customer.rowsBetween(unbounded, current))))
    sessions = buckets.groupBy(key, "session_no").agg(
        F.timestamp_micros(F.min("_bmin")).alias("session_start"),
        F.timestamp_micros(F.max("_bmax")).alias("session_end"),
        F.sum("_brows").alias("order_count"),
        F.sum("_bsum").alias("total"), F.max("_blast").alias("_last"))
    last_order = F.struct(*[F.col(key if c == key else f"_last.order.{c}").alias(c) for c in last])
    return sessions.select(key, "session_no", "session_start", "session_end", "order_count", "total",
                           last_order.alias("last_order"), F.col("_last.at").alias("last_key"))
