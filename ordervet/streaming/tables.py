"""The session table kept up to date over a stream of orders.

Each micro-batch is reduced to partial sessions, which splits a heavy customer's
orders over many tasks, and these are merged with the stored table. No order is
dropped as late: one that falls between two stored sessions makes them one.

The whole table is written anew at each micro-batch, to a folder of its own, and counts
once its commit is written (see ``ordervet.streaming.batches``).
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordervet import schemas
from ordervet.operators.changelog import merge_partial_sessions
from ordervet.operators.orders import created_orders
from ordervet.operators.sessions import session_table
from ordervet.streaming.batches import commit, hand_over, last_commit
from ordervet.streaming.runs import per_batch

TABLE_COLUMNS = ("customerId", "session_start", "session_end", "order_count", "total", "last_order")


def partial_sessions(events: DataFrame, gap: timedelta = schemas.SESSION_GAP) -> DataFrame:
    """The sessions of some of the orders, ready to be merged with those of the others."""
    return session_table(created_orders(events), gap).select(*TABLE_COLUMNS, F.col("last_key.seq").alias("last_seq"))


def start_session_table(history: DataFrame, folder: str, gap: timedelta = schemas.SESSION_GAP) -> None:
    """Set what the table starts from: the sessions of earlier order events, or of an empty table."""
    hand_over(history.sparkSession, folder, partial_sessions(history, gap))


def session_table_stream(events: DataFrame, folder: str, checkpoint: str, gap: timedelta = schemas.SESSION_GAP,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the session table in ``folder``, which ``start_session_table`` has set up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{folder}/table-{batch_id}-{uuid.uuid4().hex[:12]}"
        stored = spark.read.parquet(last_commit(spark, folder, before=batch_id).sessions)
        merge_partial_sessions(stored.unionByName(partial_sessions(batch, gap)), gap).write.parquet(path)
        commit(spark, folder, batch_id, None, path, None, 0)
    return per_batch(events, checkpoint, write, available_now)


def read_session_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table as the last finished micro-batch left it."""
    return spark.read.parquet(last_commit(spark, folder).sessions).select(*TABLE_COLUMNS)
