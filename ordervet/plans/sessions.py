"""Session jobs: session assignment, the session table and its changelog.

These expose the stateful middle of the fraud check as tables of their own:
which session each order falls into, the per-session aggregate the check
keeps, the change stream that table emits, and the way a changelog-backed
store restores it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.operators.changelog import (
    apply_changelog, merge_partial_sessions, session_changelog)
from ordervet.operators.orders import created_orders
from ordervet.operators.routing import branch_by_limit
from ordervet.operators.sessions import session_scan, session_table
from ordervet.sources.tables import read_order_events



def order_struct():
    """The Order record of a row, as one struct column."""
    return F.struct(*[F.col(c) for c in schemas.ORDER_FIELDS])


def sessionize(events: DataFrame, gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """Each Created order with its customer's session number and bounds."""
    scanned = session_scan(created_orders(events), gap=gap, limit=None)
    return scanned.select("seq", "id", "customerId", "session_no",
                          "session_start", "session_end")


def sessionize_job(spark: SparkSession, folder: str) -> DataFrame:
    return sessionize(read_order_events(spark, folder))


def customer_sessions(events: DataFrame,
                      gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """The session table: one row per customer session."""
    table = session_table(created_orders(events), gap=gap)
    return table.select("customerId", "session_start", "session_end",
                        "order_count", "total", "last_order")


def session_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_sessions(read_order_events(spark, folder))


def merge_sessions(partials: DataFrame,
                   gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """Whole sessions from stored partial session aggregates."""
    return merge_partial_sessions(partials, gap=gap).select(
        "customerId", "session_start", "session_end", "order_count", "total",
        "last_order")


def changelog(events: DataFrame, gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """The session table's change stream: upserts and tombstones per customer."""
    scanned = session_scan(created_orders(events), gap=gap, changes=True)
    return session_changelog(scanned)


def session_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    return changelog(read_order_events(spark, folder))


def restore_session_table(changes: DataFrame) -> DataFrame:
    """Apply a session changelog, as a changelog-backed store restores state."""
    return apply_changelog(changes).select(
        "customerId", "session_start", "session_end", "orderId", "total")


def session_table_from_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    return restore_session_table(changelog(read_order_events(spark, folder)))


def orders_with_totals(events: DataFrame,
                       gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """Each Created order as an (order, running total) pair with its session."""
    scanned = session_scan(created_orders(events), gap=gap)
    return scanned.select("seq", "customerId", "session_start",
                          order_struct().alias("order"),
                          F.col("total").alias("value"))


def branches(events: DataFrame, gap: timedelta = schemas.SESSION_GAP,
             limit: float = schemas.FRAUD_LIMIT) -> DataFrame:
    """Orders with running totals, routed to limit-above or limit-below."""
    return branch_by_limit(orders_with_totals(events, gap), limit=limit,
                           total="value")


def branch_by_limit_job(spark: SparkSession, folder: str) -> DataFrame:
    return branches(read_order_events(spark, folder))


# Reference statements over order_events with plain per-customer windows.
SESSION_ROWS_SQL = """
WITH orders AS (
  SELECT *, CAST(quantity AS DOUBLE) * price AS value
  FROM order_events
  WHERE state = 'Created' AND customerId IS NOT NULL AND ts IS NOT NULL
    AND price IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY customerId ORDER BY ts, seq)
                           + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens
  FROM orders
), sessions AS (
  SELECT *, sum(opens) OVER (PARTITION BY customerId ORDER BY ts, seq
                             ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flagged
), session_rows AS (
  SELECT *,
         sum(value) OVER (PARTITION BY customerId, session_no ORDER BY ts, seq
                          ROWS UNBOUNDED PRECEDING) AS total,
         min(ts) OVER (PARTITION BY customerId, session_no) AS session_start,
         max(ts) OVER (PARTITION BY customerId, session_no) AS session_end
  FROM sessions
)
"""

SESSIONIZE_SQL = SESSION_ROWS_SQL + """
SELECT seq, id, customerId, CAST(session_no AS BIGINT) AS session_no,
       session_start, session_end
FROM session_rows
"""

SESSION_TABLE_SQL = SESSION_ROWS_SQL + """
SELECT customerId, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS order_count, sum(value) AS total,
       first({'id': id, 'customerId': customerId, 'state': state,
              'product': product, 'quantity': quantity, 'price': price}
             ORDER BY ts DESC, seq DESC) AS last_order
FROM session_rows
GROUP BY customerId, session_no
"""

BRANCH_BY_LIMIT_SQL = SESSION_ROWS_SQL + """
SELECT seq, customerId, session_start,
       {'id': id, 'customerId': customerId, 'state': state, 'product': product,
        'quantity': quantity, 'price': price} AS "order",
       total AS value,
       CASE WHEN total >= 1000 THEN 'limit-above' ELSE 'limit-below' END AS branch
FROM session_rows WHERE NOT isnan(total)
"""
