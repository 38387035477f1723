"""Topics kept as folders of parquet files in the envelope layout.

A topic folder holds the columns a topic reader gives for each message
(key, value, topic, partition, offset, timestamp). Writers assign the
partition from the key and number offsets per partition in arrival order,
so ``(partition, offset)`` names one message. The same folders serve batch
reads and file-source streams; a message broker connector can stand in for
them without changing the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordervet import schemas

DEFAULT_PARTITIONS = 12
_OFFSET_BLOCK = 1 << 16


def key_partition(key: Column, partitions: int = DEFAULT_PARTITIONS) -> Column:
    """Topic partition chosen from the message key (null keys go to 0)."""
    return F.when(key.isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")


def assign_offsets(messages: DataFrame, order: str,
                   partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Add ``partition`` and ``offset``, numbering messages in ``order``.

    Offsets are dense per partition. The numbering is a prefix count done in
    two levels: row numbers inside blocks of ``order`` values, plus the
    counts of earlier blocks, so no partition's log is numbered in one task.
    """
    df = (messages.withColumn("partition", key_partition(F.col("key"), partitions))
          .withColumn("_blk", F.expr(f"({order} - pmod({order}, {_OFFSET_BLOCK})) "
                                     f"div {_OFFSET_BLOCK}")))
    in_block = Window.partitionBy("partition", "_blk").orderBy(order)
    df = df.withColumn("_rn", F.row_number().over(in_block))
    counts = df.groupBy("partition", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("partition").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_carry", F.coalesce(F.sum("_n").over(before),
                                                    F.lit(0)))
    out = df.join(counts.select("partition", "_blk", "_carry"),
                  ["partition", "_blk"])
    return (out.withColumn("offset", (F.col("_carry") + F.col("_rn") - 1).cast("long"))
            .drop("_blk", "_rn", "_carry"))


def envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ENVELOPE.fields])


def write_topic(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Append messages (envelope columns) to a topic folder."""
    envelope(messages).write.mode(mode).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder as a streaming source, from its earliest message."""
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def key_text(key: str = "key") -> Column:
    """A message key as UTF-8 text: invalid bytes as U+FFFD, null as 'null'."""
    return F.coalesce(F.make_valid_utf8(F.col(key).cast("string")), F.lit("null"))


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")
