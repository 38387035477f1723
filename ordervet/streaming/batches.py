"""The fraud check as a stream of distributed micro-batches.

Each micro-batch is judged by the scans of ``ordervet.operators.replay``, which
split a heavy customer's orders over many tasks, and starts from the open sessions
that the one before left. These sessions, the verdicts and the stream time are
written to new folders; a last small row names them and makes the micro-batch
count. A micro-batch that is repeated after a failure comes to the same result, and
readers take the first one that was finished. Nothing is ever overwritten.

The first sessions can come from a batch run over the order history, so a stream
can go live without reading that history again.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordervet import schemas
from ordervet.operators.orders import created_orders
from ordervet.operators.replay import (
    OPEN_SESSIONS, SESSION_CHANGES, judge_arrivals, open_sessions, session_changes)
from ordervet.operators.sessions import to_micros
from ordervet.streaming.runs import per_batch

_COMMIT = "batch long, judged string, sessions string, clock_us long, dropped long"


def commit(spark: SparkSession, folder: str, *row: object) -> None:
    """Make a micro-batch count, by a row of ``_COMMIT``."""
    spark.createDataFrame([row], _COMMIT).coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def committed(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each finished micro-batch, with the number of late orders it dropped."""
    return (spark.read.schema(_COMMIT).parquet(f"{folder}/commits").groupBy("batch")
            .agg(F.min(F.struct("judged", "sessions", "clock_us", "dropped")).alias("first")).select("batch", "first.*"))


def hand_over(spark: SparkSession, folder: str, sessions: DataFrame | None = None,
              clock_us: int | None = None) -> None:
    """Set what a stream in a new folder starts from: open sessions and stream time."""
    path = f"{folder}/start-{uuid.uuid4().hex[:12]}"
    (sessions if sessions is not None else spark.createDataFrame([], OPEN_SESSIONS)).write.parquet(path)
    commit(spark, folder, -1, None, path, clock_us, 0)


def sessions_left_open(judged: DataFrame, clock_us: int | None, gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """The sessions that a batch run leaves open, from its ``judged_orders``."""
    last = judged.groupBy("customerId").agg(F.max_by(F.struct(
        F.unix_micros("session_start").alias("start_us"), F.unix_micros("session_end").alias("end_us"), "total"),
        "order_no").alias("last"))
    return last.select("customerId", "last.*").where(F.col("end_us") >= F.lit(clock_us) - to_micros(gap))


def last_commit(spark: SparkSession, folder: str, before: int | None = None) -> Row:
    """The latest finished micro-batch, or the latest one before a given one."""
    done = committed(spark, folder)
    return (done if before is None else done.where(F.col("batch") < before)).orderBy(F.desc("batch")).first()


def judge_batch(orders: DataFrame, batch_id: int, folder: str, gap: timedelta = schemas.SESSION_GAP,
                limit: float = schemas.FRAUD_LIMIT, changes: bool = False) -> DataFrame:
    """Judge the orders of one micro-batch from what earlier ones left in ``folder``.

    With ``changes``, the changes to the session table are written too.
    """
    spark = orders.sparkSession
    last = last_commit(spark, folder, before=batch_id)
    rows = (created_orders(orders).withColumn("us", F.unix_micros("ts"))
            .withColumn("clock_us", F.lit(last.clock_us).cast("long")))
    path = f"{folder}/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
    judge_arrivals(rows, gap, limit, spark.read.schema(OPEN_SESSIONS).parquet(last.sessions)).write.parquet(
        f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged")
    if changes:
        session_changes(judged).write.parquet(f"{path}/changes")
    latest, dropped = judged.agg(F.max("us"), F.count_if(~F.col("accepted"))).first()
    clock = max((x for x in (latest, last.clock_us) if x is not None), default=None)
    open_sessions(judged, clock or 0, gap).write.parquet(f"{path}/sessions")
    commit(spark, folder, batch_id, f"{path}/judged", f"{path}/sessions", clock, dropped)
    return judged


def judge_stream(orders: DataFrame, folder: str, checkpoint: str, gap: timedelta = schemas.SESSION_GAP,
                 limit: float = schemas.FRAUD_LIMIT, available_now: bool = True,
                 changes: bool = False) -> StreamingQuery:
    """Judge a streaming order log from what ``hand_over`` set in ``folder``.

    An order's stream time is the latest event time of earlier micro-batches and of its
    own customer's orders so far. ``seq`` gives the order of arrival.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        judge_batch(batch, batch_id, folder, gap, limit, changes)
    return per_batch(orders, checkpoint, write, available_now=available_now)


def stream_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """All orders that a stream has judged so far; late ones are not ``accepted``."""
    paths = [row.judged for row in committed(spark, folder).where("judged IS NOT NULL").collect()]
    if not paths:
        return spark.createDataFrame([], "seq long, orderId string, accepted boolean, total double, validationResult string")
    return spark.read.parquet(*paths).where("seq >= 0").select(
        "seq", "orderId", "accepted", "total", "validationResult")


def stream_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes to the session table so far, of a stream that was told to write them."""
    paths = [row.judged.removesuffix("judged") + "changes"
             for row in committed(spark, folder).where("judged IS NOT NULL").collect()]
    return spark.read.schema(SESSION_CHANGES).parquet(*paths) if paths else spark.createDataFrame([], SESSION_CHANGES)
