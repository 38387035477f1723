"""Batch readers with declared schemas.

Every reader names its columns explicitly so that the parquet scan reads only
what a job needs and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded order log: one row per order message as it landed."""
    df = spark.read.parquet(table_path(folder, "order_events"))
    return df.select(
        F.col("id").cast("string"), F.col("customerId").cast("string"),
        F.col("state").cast("string"), F.col("product").cast("string"),
        F.col("quantity").cast("int"), F.col("price").cast("double"),
        F.col("ts").cast("timestamp"), F.col("seq").cast("long"))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic kept as parquet files in the envelope layout."""
    df = spark.read.schema(schemas.ENVELOPE).parquet(path)
    return df.select(*[F.col(f.name) for f in schemas.ENVELOPE.fields])


def read_schema_registry(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, "schema_registry"))
    return df.select(
        F.col("schema_id").cast("long"), F.col("subject").cast("string"),
        F.col("version").cast("int"), F.col("schema_json").cast("string"))
