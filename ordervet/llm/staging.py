"""Intermediate tables and join keys shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.config import fresh_dir
from ordervet.sources.tables import table_path

#: Lets Spark delete a query's shuffle files when the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOOM_FROM = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder once and read it from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and the shuffle files of that work are free to go.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    with _setting(spark, _CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def splittable(key: str) -> Column:
    """The same whole number, but as a new key for a join.

    A table that was just grouped by a key would be joined where it lies, and
    adaptive execution could then not split a hot key. A computed key makes
    both sides of the join shuffle, so it can.
    """
    return F.expr(f"{key} + 0L")


def staged_matches(df: DataFrame, ids: DataFrame, key: str, name: str) -> DataFrame:
    """Stage the rows of a wide table whose key is in `ids`.

    Spark is asked to drop most other rows by a Bloom filter of bounded size
    before it shuffles the table; by default it does so only for large scans.
    """
    wanted = ids.where(f"{key} IS NOT NULL AND {key} >= {-2**63 + 1}").select(key)
    with _setting(df.sparkSession, _BLOOM_FROM, "0"):
        return staged(df.join(wanted, key, "left_semi"), name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))
