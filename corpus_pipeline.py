"""Prepare a folder's documents for training: clean, deduplicate and mix them.

Each stage takes (spark, documents, folder) and returns the documents that it
keeps. `run` writes each stage's result to the shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.decontamination import benchmark_matches
from ordervet.llm.mixing import mixed_documents
from ordervet.llm.near_duplicates import near_duplicates
from ordervet.llm.secrets import redact_secrets
from ordervet.llm.staging import read_documents, staged
from ordervet.llm.toxicity import drop_toxic, fit_toxicity
from ordervet.sources.tables import table_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the folder's labels does not find toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return drop_toxic(docs, fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of repeated rows.

    Documents without an id all stay.
    """
    found = staged(near_duplicates(docs).select("doc_id", "kept"), "kept")
    ids = staged(found.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("kept").alias("kept"))
                 .where("doc_id IS NOT NULL AND (n > 1 OR NOT kept)"), "ids")
    alone = docs.join(ids.select("doc_id"), "doc_id", "left_anti")
    again = docs.join(ids.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"])
    return alone.unionByName(again).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    found = staged(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret and `n_chars` to match."""
    clean = redact_secrets(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
