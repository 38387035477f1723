"""Starting checkpointed streaming queries with exactly-once file outputs.

Every query keeps its progress in a checkpoint folder. Stopping a query at
any point and starting it again with the same checkpoint resumes from the
stored source position. Writers key their output by batch id, so a replayed
batch replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordervet.config import written
from ordervet.sources.topics import assign_offsets, envelope


def per_batch(stream: DataFrame, checkpoint: str,
              write: Callable[[DataFrame, int], None], available_now: bool = True) -> StreamingQuery:
    """Give each micro-batch and its id to ``write``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def decode_stream(messages: DataFrame, decode: Callable[[DataFrame], DataFrame],
                  render: Callable[[DataFrame], DataFrame], good: str, quarantine: str,
                  checkpoint: str, available_now: bool = True,
                  log: str | None = None) -> StreamingQuery:
    """Decode a topic stream into a good-rows folder and a quarantine folder.

    ``render`` shapes the decoded rows that passed; rejected messages keep
    partition, offset, key, raw value and the reason. With ``log``, the rows'
    ``line`` is also appended to that text folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch)
        ok = render(decoded.where(F.col("reason").isNull()))
        bad = decoded.where(F.col("reason").isNotNull()).select(
            "partition", "offset", "key", "value", "reason")
        ok.write.mode("overwrite").parquet(f"{good}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        if log:
            ok.select("line").write.mode("overwrite").text(f"{log}/batch={batch_id}")
    return per_batch(messages, checkpoint, write, available_now=available_now)


def publish_batch(messages: DataFrame, topic: str, batch_id: int) -> None:
    """Append a micro-batch of messages to a topic folder, numbered as a topic is.

    They are numbered from where the earlier micro-batches end; a repeated
    micro-batch replaces its own messages.
    """
    numbered = assign_offsets(written(messages.withColumn("_n", F.monotonically_increasing_id()), "messages"), "_n")
    if batch_id:
        before = (messages.sparkSession.read.parquet(topic).where(F.col("batch") < batch_id)
                  .groupBy("partition").agg(F.count("*").alias("_sent")))
        numbered = numbered.join(before, "partition", "left").withColumn(
            "offset", F.col("offset") + F.coalesce("_sent", F.lit(0)))
    envelope(numbered).write.mode("overwrite").parquet(f"{topic}/batch={batch_id}")
