"""The demo producer as a distributed generator of Created orders.

Each order gets a new customer. Every field is derived from an MD5 digest
of (seed, field, row number), so the same numbers and ``seed`` give the same
orders whatever the partitioning or cluster size. The numbers can be a count or the
positions of a real log, which gives a topic of made-up orders as large as that log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet import schemas
from ordervet.config import fresh_dir, written
from ordervet.functions import avro
from ordervet.sources.tables import read_order_events, read_schema_registry
from ordervet.sources.topics import assign_offsets, utf8, write_topic


def _digest(seed: int, field: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("seq").cast("string")))


def _uuid(seed: int, field: str) -> Column:
    h = _digest(seed, field)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10)
                                          .cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def _uniform(seed: int, field: str, n: int) -> Column:
    bits = F.conv(F.substring(_digest(seed, field), 1, 15), 16, 10).cast("long")
    return F.pmod(bits, F.lit(n))


def demo_orders(numbers: DataFrame, seed: int = 0) -> DataFrame:
    """A Created order of its own customer for each row of `numbers`, by its `seq`."""
    products = F.array(*[F.lit(p) for p in schemas.PRODUCTS])
    return numbers.select(
        "seq", _uuid(seed, "id").alias("id"), _uuid(seed, "customerId").alias("customerId"),
        F.lit("Created").alias("state"),
        F.element_at(products, (_uniform(seed, "product", 3) + 1).cast("int")).alias("product"),
        (_uniform(seed, "quantity", 3) + 1).cast("int").alias("quantity"),
        _uniform(seed, "price", 1000).cast("double").alias("price"))


def generate_orders(spark: SparkSession, n: int = 10, seed: int = 0) -> DataFrame:
    """``n`` Created orders, each for its own customer."""
    return demo_orders(spark.range(n).toDF("seq"), seed).drop("seq")


def order_messages(orders: DataFrame, registry: list, schema_id: int = 1) -> DataFrame:
    """Generated orders as framed Avro messages for the orders topic."""
    schema = next(s for s in registry if s.schema_id == schema_id)
    leaves = {(f,): F.col(f) for f in schemas.ORDER_FIELDS}
    return orders.select(*[c for c in ("seq",) if c in orders.columns], F.lit(schemas.ORDERS_TOPIC).alias("topic"),
                         utf8(F.col("id")).alias("key"), avro.framed(schema, leaves).alias("value"))


def order_producer_from_log_job(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Publish one demo order for each position of the order log, to load-test what reads the topic."""
    registry = avro.load_registry(read_schema_registry(spark, folder))
    orders = demo_orders(read_order_events(spark, folder).select("seq").distinct(), seed)
    messages = written(order_messages(orders, registry), "demo-orders")
    write_topic(assign_offsets(messages, "seq").withColumn("timestamp", F.current_timestamp()),
                fresh_dir(spark, "topic-orders"))
    return messages
