"""Near-duplicate documents by min-max hashing.

Each document's set of word shingles is hashed under a number of
permutations, and both the smallest and the largest value of each are kept:
two signature values for one evaluation, with a lower variance than two
independent minima. Bands of four values name buckets. Two documents of
similarity 0.75 share none of the 32 buckets about once in 200,000 pairs.

Buckets can be very large, so their members are not all paired with each
other. In a few rounds members try to join the bucket's leaders, which
settles groups of copies in linear time. Only members that are still outside
their bucket's main group are then compared with the others in it, after a
test of small sketches of the signatures and sets. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.components import connected_components
from ordervet.llm.spans import SHINGLE_WORDS, blocks, mix, shingle_sets
from ordervet.llm.staging import read_documents, splittable, staged, staged_matches

SIMILARITY_PERCENT = 75
PERMUTATIONS = 64
PERMUTATIONS_PER_BAND = 2
#: Sketch bits that may differ. At 75 % similarity 32 of 256 do on average,
#: with a standard deviation of 6.3.
SKETCH_DISTANCE = 67
#: Up to this distance two documents are more likely linked than not.
LIKELY_DISTANCE = 28
#: Rounds in which members try leaders before the rest is compared in full.
LEADER_ROUNDS = 2

_FACTORS = np.random.default_rng(64).integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) * 2 + 1
_SKETCH = [f"s{i}" for i in range(4)]
_PARITY = [f"p{i}" for i in range(16)]
_PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                      ("d0", pa.int64()), ("d1", pa.int64()),
                      *[(s, pa.int64()) for s in _SKETCH + _PARITY],
                      ("buckets", pa.list_(pa.int64()))])
_PROFILE_DDL = ("doc_id long, n_shingles long, d0 long, d1 long, "
                + "".join(f"{s} long, " for s in _SKETCH + _PARITY) + "buckets array<long>")


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum and maximum of each non-empty set under each permutation."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), PERMUTATIONS, 2), np.uint64)
    for k, factor in enumerate(_FACTORS):
        permuted = values * factor
        out[:, k, 0] = np.minimum.reduceat(permuted, starts)
        out[:, k, 1] = np.maximum.reduceat(permuted, starts)
    return out


def _combined(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    factors = np.arange(1, 2 * values.shape[-1], 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix((mix(values) * factors).sum(-1, dtype=np.uint64) + np.uint64(salt))


def _profiles(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    bands = PERMUTATIONS // PERMUTATIONS_PER_BAND
    for batch in batches:
        ids = batch.column(0)
        for block in blocks(batch.column(1)):
            sets = shingle_sets(block.lowered(), n)
            sizes = np.array([len(x) for x in sets])
            filled = np.flatnonzero(sizes)
            digests = np.zeros((len(sets), 2), np.uint64)
            sketch = np.zeros((len(sets), len(_SKETCH + _PARITY)), np.uint64)
            keys = np.zeros((0, bands), np.uint64)
            if len(filled):
                full = [sets[i] for i in filled]
                found = signatures(full)
                keys = _combined(found.reshape(len(full), bands, -1))
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
                bits = (mix(found).reshape(len(full), -1, 1) >> np.array([7, 40], np.uint64)) & np.uint64(1)
                sketch[filled, :4] = np.packbits(bits.reshape(len(full), -1).astype(np.uint8),
                                                 axis=1).view(np.uint64)
                for i, values in zip(filled, full):
                    digests[i] = (mix(values).sum(dtype=np.uint64),
                                  mix(values ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64))
                    odd = np.bincount((values >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
                    sketch[i, 4:] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
            offsets = np.zeros(len(sets) + 1, np.int32)
            offsets[1:] = np.cumsum(np.where(sizes > 0, bands, 0))
            yield pa.RecordBatch.from_arrays([
                ids.slice(block.first, len(block)).cast(pa.int64()), pa.array(sizes, pa.int64()),
                *[pa.array(digests[:, i].view(np.int64)) for i in range(2)],
                *[pa.array(np.ascontiguousarray(column).view(np.int64)) for column in sketch.T],
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
            ], schema=_PROFILE)


def _confirmed(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        right = blocks(batch.column(3), 1)
        for left in blocks(batch.column(2), 1):
            a, b = (shingle_sets(x.lowered(), n)[0] for x in (left, next(right)))
            common = len(np.intersect1d(a, b, assume_unique=True))
            kept.append(100 * common >= percent * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1)], names=["u", "v"]).filter(pa.array(kept, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs `u`, `v` whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("u"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("v"), F.col("text").alias("right"))
    return (pairs.join(left, "u").join(right, "v").select("u", "v", "left", "right")
            .mapInArrow(partial(_confirmed, n=n, percent=percent), "u long, v long"))


def _distance(columns: list[str]) -> str:
    return " + ".join(f"bit_count(a_{c} ^ b_{c})" for c in columns)


def _close(percent: int) -> str:
    """Whether rows a and b can be similar, by set sizes, sketches and parities.

    Every shingle flips one of 1,024 parity bits. So no more bits differ than
    shingles, which for similar sets are a known part of both sizes.
    """
    return (f"100 * least(a_n_shingles, b_n_shingles) >= {percent} * "
            f"greatest(a_n_shingles, b_n_shingles) AND {_distance(_SKETCH)} <= {SKETCH_DISTANCE} "
            f"AND {100 + percent} * ({_distance(_PARITY)}) <= "
            f"{100 - percent} * (a_n_shingles + b_n_shingles)")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _hooks(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """One pair for each member: it and the best leader outside its group.

    The leaders of a bucket are the first documents of its first and last group.
    Of those that look similar enough, the lowest is best: so a group of copies
    gathers round few leaders.
    """
    leaders = placed.groupBy("bucket").agg(
        F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
    tried = (placed.join(leaders.select(splittable("bucket").alias("bucket"), "low", "high"), "bucket")
             .select("doc_id", "group_id", F.explode(F.array("low", "high")).alias("leader"))
             .where("group_id != leader").select("doc_id", "leader").distinct())
    return (tried.withColumnsRenamed({"doc_id": "a_doc_id", "leader": "b_doc_id"})
            .join(_prefixed(sketches, "a_"), "a_doc_id").join(_prefixed(sketches, "b_"), "b_doc_id")
            .where(_close(percent))
            .groupBy("a_doc_id").agg(F.min(F.expr(
                f"struct(greatest({_distance(_SKETCH)}, {LIKELY_DISTANCE}) AS distance, b_doc_id)")).alias("best"))
            .select(F.greatest("a_doc_id", "best.b_doc_id").alias("u"),
                    F.least("a_doc_id", "best.b_doc_id").alias("v")).distinct())


def _regrouped(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with their new groups, in buckets that still hold several."""
    moved = placed.select("bucket", "doc_id").join(
        groups.select(F.col("id").alias("doc_id"), F.col("component_id").alias("group_id")),
        "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    moved = staged(moved, "grouped")
    mixed = moved.groupBy("bucket").agg(
        F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
    return staged(moved.join(mixed.select(splittable("bucket").alias("bucket")), "bucket",
                             "left_semi"), "grouped")


def _pairs_apart(placed: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of similar-looking members of a bucket that are in different groups."""
    sizes = placed.groupBy("bucket", "group_id").agg(F.count("*").alias("n"))
    mains = sizes.groupBy("bucket").agg(F.max_by("group_id", F.struct("n", "group_id")).alias("main"))
    members = staged(placed.join(mains.select(splittable("bucket").alias("bucket"), "main"), "bucket")
                     .join(sketches, "doc_id"), "apart")
    a, b = _prefixed(members.where("group_id != main"), "a_"), _prefixed(members, "b_")
    return a.join(b, F.expr(
        "a_bucket = b_bucket AND a_group_id != b_group_id "
        f"AND (b_group_id = b_main OR a_doc_id < b_doc_id) AND {_close(percent)}"
    )).select(F.greatest("a_doc_id", "b_doc_id").alias("u"),
              F.least("a_doc_id", "b_doc_id").alias("v")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity_percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Find each document's component of near-duplicate links.

    `documents` needs `doc_id` (whole number) and `text`; other columns are
    ignored. Words are runs of anything but ASCII white space, with A-Z in
    lower case. Returns for each row `doc_id`, `n_shingles`, `component_id`
    (the smallest id that links reach, its own included) and `kept`, which is
    true for one document of each component.

    Texts that are null, empty or blank have no shingles and no links. Rows
    that share an id are one document in the graph. A row without an id is
    linked with nothing and kept, and its `component_id` is null. The sketch
    test is set for a similarity of 75 % or more.
    """
    if similarity_percent < SIMILARITY_PERCENT:
        raise ValueError(f"similarity_percent must be at least {SIMILARITY_PERCENT}")
    n, percent = shingle_words, similarity_percent
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = staged(texts.mapInArrow(partial(_profiles, n=n), _PROFILE_DDL), "profiles")

    # Equal sets are one class; only its first document takes part in the search.
    named = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("d0", "d1").agg(F.min("doc_id").alias("class_id"))
    classes = staged(classes, "classes")
    firsts = named.join(classes.select(F.col("class_id").alias("doc_id"), "d0", "d1"),
                        ["doc_id", "d0", "d1"]).dropDuplicates(["doc_id", "d0", "d1"])
    members = firsts.select("doc_id", F.explode("buckets").alias("bucket"))
    crowded = members.groupBy("bucket").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    placed = staged(members.join(crowded.select(splittable("bucket").alias("bucket")), "bucket")
                    .select("bucket", "doc_id", F.col("doc_id").alias("group_id")), "buckets")
    sketches = staged(firsts.drop("buckets", "d0", "d1").join(
        placed.select("doc_id").distinct(), "doc_id", "left_semi"), "sketches")
    candidates = staged_matches(texts, sketches, "doc_id", "candidates").distinct()
    links = None
    for _ in range(LEADER_ROUNDS):
        found = _links(_hooks(placed, sketches, percent), candidates, n, percent)
        links = staged(found if links is None else links.unionByName(found), "links")
        groups = connected_components(links)
        placed = _regrouped(placed, groups)
    more = _links(_pairs_apart(placed, sketches, percent), candidates, n, percent)
    found = connected_components(links.unionByName(more))

    by_class = (classes.join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
                .select(splittable("d0").alias("d0"), "d1",
                        F.coalesce("component_id", "class_id").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", "d0", "d1")
            .join(by_class, ["d0", "d1"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.expr("component_id = doc_id"), F.lit(True)).alias("kept")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents in a folder of tables."""
    return near_duplicates(read_documents(spark, folder))
