"""The session fraud check and the reports built on it.

Every job reads the decoded order log, keeps the ``Created`` orders, splits
each customer's orders into one-hour activity sessions and judges each order
by its session's running total: ``Fail`` at or above the limit, ``Pass``
below, and no verdict for a NaN total.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.operators.orders import created_orders
from ordervet.operators.routing import verdicts
from ordervet.operators.sessions import nan_safe_verdict, session_scan
from ordervet.sources.tables import read_order_events


def judged_orders(events: DataFrame, gap: timedelta = schemas.SESSION_GAP,
                  limit: float = schemas.FRAUD_LIMIT, **scan) -> DataFrame:
    """Created orders with their session columns and ``validationResult``."""
    scanned = session_scan(created_orders(events), gap=gap, **scan)
    return scanned.withColumn("validationResult",
                              nan_safe_verdict(F.col("total"), limit))


def fraud_check(events: DataFrame, gap: timedelta = schemas.SESSION_GAP,
                limit: float = schemas.FRAUD_LIMIT) -> DataFrame:
    """One FraudCheck verdict per Created order, from its session running total.

    Works on a batch DataFrame; the streaming form lives in
    ``ordervet.streaming.runs``.
    """
    scanned = session_scan(created_orders(events), gap=gap)
    return verdicts(scanned, limit=limit)


def fraud_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_check(read_order_events(spark, folder))


# Reference statement of the fraud check over the order_events table, in
# plain SQL with a per-customer window: used to test the distributed plan.
FRAUD_CHECK_SQL = """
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
), totals AS (
  SELECT *, sum(value) OVER (PARTITION BY customerId, session_no ORDER BY ts, seq
                             ROWS UNBOUNDED PRECEDING) AS total
  FROM sessions
)
SELECT id AS orderId, 'FraudCheck' AS checkType,
       CASE WHEN total >= 1000 THEN 'Fail' ELSE 'Pass' END AS validationResult
FROM totals WHERE NOT isnan(total)
"""
