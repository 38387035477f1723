"""Removal of long passages that occur more than once in a corpus.

The index keeps runs instead of positions. Each text is sampled at anchors: the
smallest of the 64-byte strings in every stretch of the wanted length. Equal
passages have equal anchors, wherever they stand. An anchor stands for the run of
all passages that hold it, and is indexed with a hash of everything that they
cover. Where two runs are equal, all their passages repeat, and nothing more needs
to be compared; so a thousand copies cost as much as a thousand entries. Only runs
that agree in the anchor but not throughout, which are the ends of repeated
stretches, are opened: first into runs of 48 passages, then, where these differ in
turn, into single ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.spans import Block, blocks, mix
from ordervet.llm.staging import read_documents, splittable, staged, staged_matches

PASSAGE_BYTES = 400
ANCHOR_BYTES = 64
#: Passages in a run of the second level.
STEP = 48

_RUNS_DDL = "key long, at int, size int, core long, run long"


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """The least or greatest value of each full window, in two passes."""
    padded = np.full(-(-len(values) // width) * width, fill, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(-1, width)
    ahead = best.accumulate(table, axis=1).ravel()
    behind = best.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return best(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of at least one window of that width."""
    least = _sliding(hashes, width, np.minimum, 2**64 - 1)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(_sliding(around, width, np.maximum, 0) == hashes)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _indexed(block: Block, key: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray,
             core: int, reach: tuple[int, int]) -> pa.RecordBatch:
    """Runs around the strings of `core` bytes at positions `at` of a block.

    A run reaches from before to after the string's start, within its text, which
    lies from `first` to `last`. If it is the whole text, the start counts as well,
    or a short text's runs would be repetitions of each other.
    """
    low, high = np.maximum(first, at - reach[0]), np.minimum(last, at + reach[1])
    whole = (low == first) & (high == last)
    run = mix(block.hashes(low, high) + np.where(whole, at - first + 1, 0).astype(np.uint64))
    return pa.RecordBatch.from_arrays([
        pa.array(key), pa.array((at - first).astype(np.int32)), pa.array((last - first).astype(np.int32)),
        _signed(block.hashes(at, at + core)), _signed(run)], names=["key", "at", "size", "core", "run"])


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The run around each anchor of each text."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            found, owners = [], []
            for i in np.flatnonzero(np.diff(block.offsets) >= length):
                starts = np.arange(block.offsets[i], block.offsets[i + 1] - ANCHOR_BYTES + 1)
                at = anchors(block.hashes(starts, starts + ANCHOR_BYTES), length - ANCHOR_BYTES + 1)
                found.append(at + block.offsets[i])
                owners.append(np.full(len(at), i))
            if found:
                at, owner = np.concatenate(found), np.concatenate(owners)
                yield _indexed(block, keys[block.first + owner], block.offsets[owner],
                               block.offsets[owner + 1], at, ANCHOR_BYTES, (length - ANCHOR_BYTES, length))


def _shorter_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of STEP passages, for the passages that hold one of a text's anchors.

    Steps are counted from the anchor, so equal passages fall into equal steps.
    """
    back = STEP * np.arange(-(-(length - ANCHOR_BYTES + 1) // STEP))
    core = length - STEP + 1
    for batch in batches:
        for i, block in enumerate(blocks(batch.column(1), 1)):
            at = np.unique(batch.column(2)[i].values.to_numpy()[:, None].astype(np.int64) - back)
            at = at[(at >= 0) & (at + core <= len(block.data))]
            zero = np.zeros(len(at), np.int64)
            key = np.full(len(at), batch.column(0)[i].as_py(), np.int64)
            yield _indexed(block, key, zero, zero + len(block.data), at, core, (STEP - 1, length))


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the single passages of a text's listed runs."""
    for batch in batches:
        for i, block in enumerate(blocks(batch.column(1), 1)):
            at = batch.column(2)[i].values.to_numpy()[:, None].astype(np.int64) - np.arange(STEP)
            at = np.unique(at[(at >= 0) & (at + length <= len(block.data))])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), batch.column(0)[i].as_py(), np.int64)),
                pa.array(at.astype(np.int32)), _signed(block.hashes(at, at + length)),
            ], names=["key", "start", "passage"])


def _covered(size: int, spans: np.ndarray) -> np.ndarray:
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, spans[:, 0], 1)
    np.add.at(steps, spans[:, 1], -1)
    return np.cumsum(steps)[:size] > 0


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, block in enumerate(blocks(batch.column(1), 1)):
            gone = np.zeros(len(block.data), bool)
            if batch.column(2)[i].is_valid:
                flat = batch.column(2)[i].values.flatten()
                gone = _covered(len(block.data), np.column_stack([x.to_numpy() for x in flat]))
            kept = block.data[~gone].tobytes()
            rows.append((len(block.data), int(gone.sum()),
                         int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()), kept))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(x, pa.int64()) for x in columns[:3]],
             pa.array(columns[3], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _settled(runs: DataFrame, before: int, after: int) -> tuple[DataFrame, DataFrame]:
    """Spans of runs that repeat as a whole, and by text the runs to open."""
    place = F.xxhash64("key", "at")
    shared = runs.groupBy("core").agg(
        F.min(place).alias("p0"), F.max(place).alias("p1"), F.min("run").alias("r0"),
        F.max("run").alias("r1")).where("p0 != p1").select(
            splittable("core").alias("core"), F.expr("r0 = r1").alias("same"))
    runs = staged(runs.join(shared, "core"), "shared")
    mixed = runs.where("NOT same").withColumn("place", place)
    equal = (mixed.groupBy("run").agg(F.min("place").alias("p0"), F.max("place").alias("p1"))
             .where("p0 != p1").select(splittable("run").alias("run"), "p0"))
    mixed = staged(mixed.join(equal, "run", "left"), "mixed")
    whole = runs.where("same").unionByName(mixed.where("p0 IS NOT NULL").drop("p0", "place"))
    # Of equal runs, one is opened for others to be matched with, if there are any.
    odd = mixed.where("p0 IS NULL").groupBy("core").agg(F.lit(1).alias("one"))
    ends = (mixed.where("p0 IS NULL OR p0 = place")
            .join(odd.select(splittable("core").alias("core")), "core", "left_semi")
            .groupBy("key").agg(F.collect_set("at").alias("at")))
    spans = whole.select("key", F.greatest(F.col("at") - before, F.lit(0)).alias("low"),
                         F.least(F.col("at") + after, "size").alias("high"))
    return spans, staged(ends, "ends")


def repeated_spans(texts: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Byte spans, by text, that are covered by repeated passages.

    `texts` has `key`, which names a text, and `text`. Returns `key` and `spans`,
    an array of structs of `low` and `high`, which may overlap.
    """
    long_runs, ends = _settled(texts.mapInArrow(partial(_runs, length=length), _RUNS_DDL),
                               length - ANCHOR_BYTES, length)
    texts = staged_matches(texts, ends, "key", "texts")

    def opened(ends: DataFrame) -> DataFrame:
        return texts.join(ends, "key").select("key", "text", "at")

    short_runs, ends = _settled(opened(ends).mapInArrow(
        partial(_shorter_runs, length=length), _RUNS_DDL), STEP - 1, length)
    passages = staged(opened(ends).mapInArrow(
        partial(_passages, length=length), "key long, start int, passage long"), "passages")
    repeated = (passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1")
                .select(splittable("passage").alias("passage")))
    single = passages.join(repeated, "passage", "left_semi").select(
        "key", F.col("start").alias("low"), (F.col("start") + length).alias("high"))
    return (long_runs.unionByName(short_runs).unionByName(single).groupBy("key")
            .agg(F.collect_list(F.struct("low", "high")).alias("spans")))


def remove_repeats(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove every byte that a repeated passage of `length` bytes covers.

    A passage repeats if it starts anywhere else, in the same text or another;
    all its occurrences go. `documents` has `doc_id` and `text`, read as UTF-8.
    Returns for each row `doc_id`, `n_bytes`, `n_removed`, `n_spans` (runs of removed
    bytes) and `kept`, the bytes that are left. Null texts are empty. Rows with the
    same id and text are one document and no repetition of each other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    spans = staged(repeated_spans(texts.select("key", "text"), length), "spans")
    return (texts.join(spans.select(splittable("key").alias("key"), "spans"), "key", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of 400 bytes that repeat."""
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
