"""Mixing sources to target weights.

A source's share of the mix follows its weight, but no source is repeated more
often than a given number of times; what it cannot use goes to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordervet.llm.staging import read_documents, staged

WEIGHTS = (3, 1, 2)
TOTAL_RATE = 1.5
MOST_REPEATS = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_rate: float = TOTAL_RATE, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that each source gives to the mix.

    `sizes` has `source` and `size` for each document. Sources in code-point
    order, null last, take the weights in turn and repeat them. The targets sum
    to `total_rate` times all words. A source whose share exceeds
    `most_repeats` times its size stops there and the others share the excess by
    weight; with sources sorted by the level at which they stop, one pass of
    running sums finds the common level. The windows run over one row a source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn(
        "stop", most_repeats * F.col("source_size") / F.col("weight"))
    by_stop = Window.orderBy("stop", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    below = F.coalesce(F.sum(most_repeats * F.col("source_size")).over(
        by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = ((total_rate * F.sum("source_size").over(everything) - below)
             / F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("stop") > F.col("level"), F.struct("stop", "level")))
                        .over(everything)["level"])
            .select("source", "source_size", F.least(
                most_repeats * F.col("source_size").cast("double"),
                F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf")))).alias("target")))


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A fixed number from 0 to 1 for each document."""
    bits = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed))
    return bits.bitwiseAND(2**52 - 1) / 2**52


def _with_copies(rows: DataFrame, sizes: DataFrame, draw: Column, **options) -> DataFrame:
    """Join each row's source and add `_copies`, how often the mix takes it."""
    targets = staged(source_targets(sizes, **options), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.col("source").alias("_source"), F.col("source_size").alias("_size"),
                             F.col("target").alias("_target"), rate.alias("_rate"))
    copies = F.floor("_rate") + (draw < F.col("_rate") - F.floor("_rate")).cast("long")
    return (rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies))


def mixing_plan(documents: DataFrame, seed: int = 0, **options) -> DataFrame:
    """How often the mix repeats each document.

    Returns one row for each input row: `doc_id`, `size` in words, its source's
    `source_size` and `target`, and `taken` (words, repeats counted). A document
    is taken floor(rate) times, and once more if a hash of its id and the seed
    falls below the fraction; so runs agree. Options are those of
    `source_targets`. Null texts have no words. Documents without a source are a
    source of their own. A document without an id is hashed by its text, and rows
    that share an id share its draw.
    """
    sizes = staged(documents.select("doc_id", "source", _words().alias("size"),
                                    _draw(seed).alias("draw")), "sizes")
    return _with_copies(sizes, sizes, F.col("draw"), **options).select(
        "doc_id", "size", F.col("_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("size") * F.col("_copies")).alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix itself: each row as often as `mixing_plan` takes it, columns unchanged."""
    sizes = documents.select("source", _words().alias("size"))
    rows = _with_copies(documents, sizes, _draw(seed), **options).where("_copies > 0")
    return (rows.withColumn("_copy", F.explode(F.expr("sequence(1, int(_copies))")))
            .select(*documents.columns))


def mixing_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: what each gives to its source's target."""
    return mixing_plan(read_documents(spark, folder))
