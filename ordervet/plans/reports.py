"""Reports over the fraud check, for reviewing verdicts and tuning its settings.

All of them are aggregates over the judged orders or their sessions; the
aggregates combine map-side, so a heavy customer or product never lands in
one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.config import written
from ordervet.operators.orders import CREATED, created_orders
from ordervet.operators.sessions import crowded_groups, session_table
from ordervet.plans.fraud import judged_orders
from ordervet.sources.tables import read_order_events

QUANTILES_SESSION_TOTAL = (0.5, 0.9, 0.99)
GAPS_MINUTES = (15, 30, 60, 120, 240, 480, 720, 1440)


def _counts(df: DataFrame) -> list:
    verdict = F.col("validationResult")
    return [F.count(verdict).alias("verdicts"),
            F.count(F.when(verdict == "Fail", 1)).alias("fail"),
            F.count(F.when(verdict == "Pass", 1)).alias("pass")]


def verdict_sweep(events: DataFrame, gaps_hours=(1, 24),
                  limit: float = schemas.FRAUD_LIMIT) -> DataFrame:
    """Verdict counts of the fraud check for several session gaps."""
    parts = []
    for hours in gaps_hours:
        judged = judged_orders(events, gap=timedelta(hours=hours), limit=limit)
        verdict = F.col("validationResult")
        parts.append(judged.agg(
            F.lit(hours).cast("int").alias("gap_hours"),
            F.count(verdict).alias("verdicts"),
            F.count(F.when(F.col("opens"), 1)).alias("sessions"),
            F.count(F.when(verdict == "Fail", 1)).alias("fail"),
            F.count(F.when(verdict == "Pass", 1)).alias("pass"),
            F.count(F.when((verdict == "Fail") & (F.col("value") < limit), 1))
            .alias("fail_by_accumulation"),
            F.count(F.when(F.col("total") == limit, 1)).alias("total_at_limit")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def verdict_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return verdict_sweep(read_order_events(spark, folder))


def session_gap_sweep(events: DataFrame, gaps_minutes=GAPS_MINUTES,
                      limit: float = schemas.FRAUD_LIMIT) -> DataFrame:
    """Sessions and fail rate for each inactivity gap, to choose the gap.

    All gaps need the orders by customer, so these are shuffled once for all.
    """
    verdict = F.col("validationResult")
    crowded = crowded_groups(created_orders(events))
    parts = [judged_orders(events, gap=timedelta(minutes=minutes), limit=limit, crowded=crowded).agg(
        F.lit(minutes).cast("int").alias("gap_minutes"),
        F.count(F.when(F.col("opens"), 1)).alias("sessions"),
        F.count(verdict).alias("verdicts"),
        F.count(F.when(verdict == "Fail", 1)).alias("fails")) for minutes in gaps_minutes]
    return reduce(DataFrame.unionByName, parts).withColumn(
        "fail_rate", F.try_divide("fails", "verdicts"))


def session_gap_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_gap_sweep(read_order_events(spark, folder))


def shipped_despite_fail(events: DataFrame) -> DataFrame:
    """Order ids that failed the fraud check at least once and were shipped."""
    verdict = F.col("validationResult")
    failed = judged_orders(events).groupBy(F.col("id").alias("orderId")).agg(
        F.count(F.when(verdict == "Fail", 1)).alias("fails"),
        F.count(F.when(verdict == "Pass", 1)).alias("passes"),
        F.max(F.when(verdict == "Fail", F.col("total"))).alias("highest_total")).where("fails > 0")
    shipped = events.where(F.col("state") == "Shipped").groupBy(
        F.col("id").alias("orderId")).agg(F.min("ts").alias("shipped_at"))
    return failed.join(shipped, "orderId")


def shipped_despite_fail_job(spark: SparkSession, folder: str) -> DataFrame:
    return shipped_despite_fail(read_order_events(spark, folder))


def fail_by_accumulation(events: DataFrame,
                         limit: float = schemas.FRAUD_LIMIT) -> DataFrame:
    """Orders that fail only through their session's accumulated total."""
    judged = judged_orders(events, limit=limit)
    return (judged.where((F.col("validationResult") == "Fail")
                         & (F.col("value") < limit))
            .select("seq", F.col("id").alias("orderId"), "customerId",
                    "value", "total"))


def fail_by_accumulation_job(spark: SparkSession, folder: str) -> DataFrame:
    return fail_by_accumulation(read_order_events(spark, folder))


def customer_fraud_summary(events: DataFrame) -> DataFrame:
    """Per customer: sessions, orders, verdict counts and largest session total."""
    judged = judged_orders(events)
    verdict = F.col("validationResult")
    closing_total = F.when(F.col("opens") & ~F.isnan("session_total"),
                           F.col("session_total"))
    return judged.groupBy("customerId").agg(
        F.count(F.when(F.col("opens"), 1)).alias("sessions"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(verdict == "Fail", 1)).alias("fails"),
        F.count(F.when(verdict == "Pass", 1)).alias("passes"),
        F.count(F.when(verdict.isNull(), 1)).alias("no_verdict"),
        F.max(closing_total).alias("max_session_total"))


def customer_fraud_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_fraud_summary(read_order_events(spark, folder))


def daily_verdicts(events: DataFrame) -> DataFrame:
    """Fails and passes per UTC calendar day of the order's event time."""
    judged = judged_orders(events).where(F.col("validationResult").isNotNull())
    # The UTC calendar day, whatever the session time zone.
    day = F.expr("date_from_unix_date(CAST((unix_micros(ts) - pmod(unix_micros(ts), "
                 "86400000000)) div 86400000000 AS INT))")
    verdict = F.col("validationResult")
    return judged.groupBy(day.alias("day")).agg(
        F.count(F.when(verdict == "Fail", 1)).alias("fails"),
        F.count(F.when(verdict == "Pass", 1)).alias("passes"))


def daily_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_verdicts(read_order_events(spark, folder))


def product_verdicts(events: DataFrame) -> DataFrame:
    """Verdicts, fails and fail rate per product text as written."""
    judged = judged_orders(events).where(F.col("validationResult").isNotNull())
    out = judged.groupBy("product").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count(F.when(F.col("validationResult") == "Fail", 1)).alias("fails"))
    return out.withColumn("fail_rate",
                          F.col("fails").cast("double") / F.col("verdicts"))


def product_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_verdicts(read_order_events(spark, folder))


def session_size_histogram(events: DataFrame,
                           gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """How many sessions hold one, two, ... orders."""
    table = session_table(created_orders(events), gap=gap)
    return (table.groupBy(F.col("order_count").alias("orders_in_session"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def session_size_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_size_histogram(read_order_events(spark, folder))


def session_total_quantiles(events: DataFrame, probabilities=QUANTILES_SESSION_TOTAL,
                            rank_error: float = 0.01) -> DataFrame:
    """Percentiles of final session totals (NaN totals left out).

    Uses Spark's mergeable quantile sketch; each answer is a total of some
    session and its rank is within ``rank_error * n`` of ``p * n``.
    """
    accuracy = max(int(round(1.0 / rank_error)) * 10, 100)
    table = session_table(created_orders(events))
    totals = table.where(~F.isnan("total")).select("total")
    est = totals.agg(F.percentile_approx("total", list(probabilities),
                                         accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"),
                         F.col("q").alias("total"))
    return est.select(F.explode(pairs).alias("x")).select(
        F.col("x.p").alias("p"), F.col("x.total").alias("total"))


def session_total_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_total_quantiles(read_order_events(spark, folder))


def unverdicted_orders(events: DataFrame) -> DataFrame:
    """Created rows the fraud check leaves without a verdict, with the reason."""
    created = events.where(F.col("state") == F.lit(CREATED))
    missing = (created.where(F.col("customerId").isNull() | F.col("ts").isNull()
                             | F.col("price").isNull())
               .select("seq", "id", F.lit("missing_field").alias("reason")))
    nan_total = (judged_orders(events)
                 .where(F.isnan("total"))
                 .select("seq", "id", F.lit("nan_total").alias("reason")))
    return missing.unionByName(nan_total)


def unverdicted_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return unverdicted_orders(read_order_events(spark, folder))


def repeated_order_ids(events: DataFrame) -> DataFrame:
    """Order ids that occur on more than one Created row."""
    created = events.where(F.col("state") == F.lit(CREATED))
    return (created.groupBy("id")
            .agg(F.count(F.lit(1)).alias("created_rows"),
                 F.count_distinct("seq").alias("distinct_seq"),
                 F.count_distinct("customerId").alias("distinct_customers"))
            .where(F.col("created_rows") >= 2))


def repeated_order_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_order_ids(read_order_events(spark, folder))


def normalized_customer(col: str = "customerId"):
    """Customer id without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^[ \t\n\r]+|[ \t\n\r]+$", ""))


def customer_key_variants(events: DataFrame) -> DataFrame:
    """Customer ids that differ only by case or surrounding white space.

    Two-level aggregate: rows per raw id first (combined map-side), then raw
    ids per normal form.
    """
    raw = (events.where(F.col("customerId").isNotNull())
           .groupBy("customerId").agg(F.count(F.lit(1)).alias("n")))
    return (raw.groupBy(normalized_customer().alias("normalized_id"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .where(F.col("variants") >= 2))


def customer_key_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_key_variants(read_order_events(spark, folder))


# Reference statements over order_events with plain per-customer windows.
def _judged_sql(gap: int, unit: str = "HOUR") -> str:
    return f"""
    SELECT *, CASE WHEN isnan(total) THEN NULL WHEN total >= 1000 THEN 'Fail'
                   ELSE 'Pass' END AS verdict
    FROM (
      SELECT *, sum(value) OVER (PARTITION BY customerId, session_no ORDER BY ts, seq
                                 ROWS UNBOUNDED PRECEDING) AS total,
                sum(value) OVER (PARTITION BY customerId, session_no) AS session_total
      FROM (
        SELECT *, sum(opens) OVER (PARTITION BY customerId ORDER BY ts, seq
                                   ROWS UNBOUNDED PRECEDING) AS session_no
        FROM (
          SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY customerId
                                                  ORDER BY ts, seq)
                                    + INTERVAL {gap} {unit} THEN 0 ELSE 1 END AS opens
          FROM (SELECT *, CAST(quantity AS DOUBLE) * price AS value
                FROM order_events
                WHERE state = 'Created' AND customerId IS NOT NULL
                  AND ts IS NOT NULL AND price IS NOT NULL))))"""


def _sweep_sql(hours: int) -> str:
    return f"""
    SELECT CAST({hours} AS INTEGER) AS gap_hours,
           count(verdict) AS verdicts, sum(opens) AS sessions,
           count(*) FILTER (WHERE verdict = 'Fail') AS fail,
           count(*) FILTER (WHERE verdict = 'Pass') AS pass,
           count(*) FILTER (WHERE verdict = 'Fail' AND value < 1000)
             AS fail_by_accumulation,
           count(*) FILTER (WHERE total = 1000) AS total_at_limit
    FROM ({_judged_sql(hours)})"""


VERDICT_SWEEP_SQL = _sweep_sql(1) + "\nUNION ALL\n" + _sweep_sql(24)

SESSION_GAP_SWEEP_SQL = "\nUNION ALL\n".join(f"""
SELECT CAST({minutes} AS INTEGER) AS gap_minutes, CAST(sum(opens) AS BIGINT) AS sessions,
       count(verdict) AS verdicts, count(*) FILTER (WHERE verdict = 'Fail') AS fails,
       count(*) FILTER (WHERE verdict = 'Fail') / count(verdict) AS fail_rate
FROM ({_judged_sql(minutes, "MINUTE")})""" for minutes in GAPS_MINUTES)

SHIPPED_DESPITE_FAIL_SQL = f"""
SELECT id AS orderId, fails, passes, highest_total, shipped_at
FROM (SELECT id, count(*) FILTER (WHERE verdict = 'Fail') AS fails,
             count(*) FILTER (WHERE verdict = 'Pass') AS passes,
             max(total) FILTER (WHERE verdict = 'Fail') AS highest_total
      FROM ({_judged_sql(1)}) GROUP BY id)
JOIN (SELECT id, min(ts) AS shipped_at FROM order_events WHERE state = 'Shipped' GROUP BY id)
USING (id) WHERE fails > 0
"""

FAIL_BY_ACCUMULATION_SQL = f"""
SELECT seq, id AS orderId, customerId, value, total
FROM ({_judged_sql(1)}) WHERE verdict = 'Fail' AND value < 1000
"""

CUSTOMER_FRAUD_SUMMARY_SQL = f"""
SELECT customerId, sum(opens) AS sessions, count(*) AS orders,
       count(*) FILTER (WHERE verdict = 'Fail') AS fails,
       count(*) FILTER (WHERE verdict = 'Pass') AS passes,
       count(*) FILTER (WHERE verdict IS NULL) AS no_verdict,
       max(session_total) FILTER (WHERE NOT isnan(session_total)) AS max_session_total
FROM ({_judged_sql(1)}) GROUP BY customerId
"""

DAILY_VERDICTS_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       count(*) FILTER (WHERE verdict = 'Fail') AS fails,
       count(*) FILTER (WHERE verdict = 'Pass') AS passes
FROM ({_judged_sql(1)}) WHERE verdict IS NOT NULL GROUP BY 1
"""

PRODUCT_VERDICTS_SQL = f"""
SELECT product, count(*) AS verdicts,
       count(*) FILTER (WHERE verdict = 'Fail') AS fails,
       CAST(count(*) FILTER (WHERE verdict = 'Fail') AS DOUBLE) / count(*) AS fail_rate
FROM ({_judged_sql(1)}) WHERE verdict IS NOT NULL GROUP BY product
"""

SESSION_SIZE_HISTOGRAM_SQL = f"""
SELECT orders_in_session, count(*) AS sessions
FROM (SELECT count(*) AS orders_in_session FROM ({_judged_sql(1)})
      GROUP BY customerId, session_no)
GROUP BY orders_in_session
"""

UNVERDICTED_ORDERS_SQL = f"""
SELECT seq, id, 'missing_field' AS reason FROM order_events
WHERE state = 'Created' AND (customerId IS NULL OR ts IS NULL OR price IS NULL)
UNION ALL
SELECT seq, id, 'nan_total' AS reason FROM ({_judged_sql(1)}) WHERE isnan(total)
"""

REPEATED_ORDER_IDS_SQL = """
SELECT id, count(*) AS created_rows, count(DISTINCT seq) AS distinct_seq,
       count(DISTINCT customerId) AS distinct_customers
FROM order_events WHERE state = 'Created'
GROUP BY id HAVING count(*) >= 2
"""


QUANTILES_LATENESS = (0.5, 0.9, 0.99, 0.999)


def lateness(events: DataFrame) -> DataFrame:
    """Per arrival position: lateness behind the stream clock and copies."""
    from ordervet.operators.clock import stream_clock
    clock = stream_clock(created_orders(events))
    return clock.select("seq", "copies",
                        (F.col("clock_us") - F.col("ts_us")).alias("lateness_us"))


def lateness_profile(events: DataFrame) -> DataFrame:
    """Histogram of Created-order lateness by whole minutes."""
    late = lateness(events)
    minutes = F.expr("lateness_us div 60000000")
    return late.groupBy(minutes.alias("lateness_minutes")).agg(
        F.sum("copies").alias("orders"))


def lateness_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_profile(read_order_events(spark, folder))


def lateness_quantiles(events: DataFrame, probabilities=QUANTILES_LATENESS,
                       rank_error: float = 0.001) -> DataFrame:
    """Percentiles of lateness in milliseconds, within ``rank_error * n``.

    Copies of a message each count; they are expanded back before the
    mergeable quantile sketch so every order has its own rank.
    """
    accuracy = max(int(round(1.0 / rank_error)) * 10, 100)
    late = lateness(events).select(
        F.explode(F.array_repeat(F.expr("lateness_us div 1000"),
                                 F.col("copies").cast("int"))).alias("ms"))
    est = late.agg(F.percentile_approx("ms", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"),
                         F.col("q").alias("lateness_ms"))
    return est.select(F.explode(pairs).alias("x")).select(
        F.col("x.p").alias("p"), F.col("x.lateness_ms").cast("long").alias("lateness_ms"))


def lateness_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return lateness_quantiles(read_order_events(spark, folder))


LATENESS_PROFILE_SQL = """
WITH orders AS (
  SELECT seq, ts FROM order_events
  WHERE state = 'Created' AND customerId IS NOT NULL AND ts IS NOT NULL
    AND price IS NOT NULL
), clocked AS (
  SELECT ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                           AND CURRENT ROW) AS clock
  FROM orders
)
SELECT CAST(floor((epoch_us(clock) - epoch_us(ts)) / 60000000) AS BIGINT)
         AS lateness_minutes,
       count(*) AS orders
FROM clocked GROUP BY 1
"""


def late_order_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    from ordervet.operators.replay import late_order_replay
    return late_order_replay(read_order_events(spark, folder))


def _counted(judged: DataFrame, name: str, *keys: str) -> DataFrame:
    """Failed and passed rows of each arrival position."""
    return judged.groupBy(*keys, "seq").agg(
        *[F.count_if(F.col("validationResult") == result).alias(f"{name}_{result.lower()}") for result in ("Fail", "Pass")],
        *([F.count_if(~F.col("accepted")).alias(f"{name}_dropped")] if "accepted" in judged.columns else []))


def _without_ids(events: DataFrame) -> DataFrame:
    """Order ids are long, and verdicts do not depend on them."""
    return events.withColumn("id", F.lit(None).cast("string"))


def _drift(events: DataFrame, batch: DataFrame, other: DataFrame, name: str, *keys: str) -> DataFrame:
    """Positions at which a replay's verdicts differ from the batch check's.

    ``batch`` and ``other`` are ``_counted``, ``other`` also by ``keys``. Both count every
    order, so each position is on both sides. Only the positions found get their order ids.
    """
    counts = ["batch_fail", "batch_pass", f"{name}_fail", f"{name}_pass", f"{name}_dropped"]
    found = other.join(batch, "seq").select(*keys, "seq", *counts).where(
        f"batch_fail != {name}_fail OR batch_pass != {name}_pass")
    found = written(found, "drift")
    ids = created_orders(events).join(found.select("seq").distinct(), "seq", "left_semi").groupBy("seq").agg(
        F.first("id").alias("orderId"))
    return found.join(ids, "seq").select(*keys, "seq", "orderId", *counts)


def verdict_drift(events: DataFrame) -> DataFrame:
    """Orders whose verdict differs between the batch check and the replay."""
    from ordervet.operators.replay import late_order_replay
    return _drift(events, _counted(judged_orders(events), "batch"),
                  _counted(late_order_replay(_without_ids(events)), "replay"), "replay")


def verdict_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return verdict_drift(read_order_events(spark, folder))


def stream_vs_batch_drift(events: DataFrame, sizes: Sequence[int] = (1, 6, 30)) -> DataFrame:
    """Orders whose verdict depends on being judged in a stream of micro-batches.

    The log is cut into as many equal micro-batches as each of ``sizes`` says. A stream
    knows the other customers' event times only from earlier micro-batches, so their
    size decides which late orders it drops. All sizes are judged in one run, each with
    customers of its own.
    """
    from ordervet.operators.clock import ranked_positions
    from ordervet.operators.replay import judge_arrivals
    places = written(ranked_positions(events), "positions")
    n = places.count()
    ranked = written(created_orders(_without_ids(events)).withColumn("us", F.unix_micros("ts")).join(places, "seq").select(
        "customerId", "seq", "id", "us", "value", "rank"), "ranked")
    orders = ranked.withColumn(
        "micro_batches", F.explode(F.array(*[F.lit(k) for k in sizes]))).withColumn(
        "batch", F.expr(f"rank * micro_batches div {max(n, 1)}"))
    # One row for each micro-batch: their number is a parameter.
    before = Window.partitionBy("micro_batches").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    clocks = orders.groupBy("micro_batches", "batch").agg(F.max("us").alias("latest")).withColumn(
        "clock_us", F.max("latest").over(before)).drop("latest")
    own = F.concat_ws("/", "micro_batches", "customerId")
    judged = judge_arrivals(orders.join(F.broadcast(clocks), ["micro_batches", "batch"]).withColumn("customerId", own),
                            crowded=crowded_groups(orders.withColumn("customerId", own)))
    judged = judged.withColumn("micro_batches", F.substring_index("customerId", "/", 1).cast("int"))
    batch = _counted(judged_orders(events, crowded=crowded_groups(ranked)), "batch")
    return _drift(events, batch, _counted(judged, "stream", "micro_batches"), "stream", "micro_batches")


def stream_vs_batch_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_vs_batch_drift(read_order_events(spark, folder))
