"""The stream entry point: Avro orders topic in, framed Avro verdicts out."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordervet import schemas
from ordervet.config import written
from ordervet.functions import avro
from ordervet.streaming.batches import judge_batch
from ordervet.streaming.runs import per_batch, publish_batch


def numbered_by_time(orders: DataFrame) -> DataFrame:
    """Add ``seq``, which rises with event time, then partition and offset.

    The orders are sorted over all tasks; numbers leave gaps only between tasks.
    """
    order = ["ts", "partition", "offset"]
    return written(orders.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("seq", F.monotonically_increasing_id()), "numbered")


def order_validation_stream(messages: DataFrame, registry: list, validations_topic: str, quarantine: str,
                            folder: str, checkpoint: str, gap: timedelta = schemas.SESSION_GAP,
                            limit: float = schemas.FRAUD_LIMIT, available_now: bool = True) -> StreamingQuery:
    """Judge a topic's Created orders and append verdicts to the validations topic.

    ``messages`` streams a topic's envelope columns from any source. Each message
    is decoded with its writer schema; those that fail go to ``quarantine``. Verdicts
    are keyed by order id. ``folder`` keeps the open sessions; ``hand_over`` sets what
    it starts from. Offsets of different partitions cannot be compared, so the orders of
    a micro-batch are judged by event time.
    """
    schema = avro.latest_schema(registry, schemas.VALIDATIONS_SUBJECT)
    leaves = {(f,): F.col(f) for f in ("orderId", "checkType", "validationResult")}

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = written(avro.decode_framed(batch, registry, schemas.ORDERS_SUBJECT).select(
            "partition", "offset", "key", F.expr("if(reason IS NULL, NULL, value)").alias("value"), "reason",
            F.col("timestamp").alias("ts"), *schemas.ORDER_FIELDS), "decoded")
        (decoded.where("reason IS NOT NULL").select("partition", "offset", "key", "value", "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        judged = judge_batch(numbered_by_time(decoded.where("reason IS NULL")), batch_id, folder, gap, limit)
        verdicts = judged.where("seq >= 0 AND validationResult IS NOT NULL").withColumn(
            "checkType", F.lit(schemas.CHECK_FRAUD))
        publish_batch(verdicts.select(
            F.encode("orderId", "UTF-8").alias("key"), avro.framed(schema, leaves).alias("value"),
            F.lit(schemas.VALIDATIONS_TOPIC).alias("topic"), F.current_timestamp().alias("timestamp")),
            validations_topic, batch_id)
    return per_batch(messages, checkpoint, write, available_now)
