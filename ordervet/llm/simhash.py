"""Near-duplicate documents by SimHash, searched with chains of segments.

A fingerprint's bits are the majority votes of its shingles' hashes. Fingerprints
are cut into segments that lie on a ring, one more than bits may differ. If two
fingerprints differ in at most that many bits, there is a segment from which on
every chain stays within its share of the budget: the first segment is equal, the
first two differ in one bit at most, the first three in two, and so on. The first
two segments are the key of a join; longer chains prune what the join finds, and
the full distance decides.

In a family of many texts that are almost alike, a key can have a very large
group. Its pairs are never listed. Two fingerprints within an even distance d of
each other have a point between them that is d / 2 bits from both, so members of
such groups are linked through these points, of which each has a fixed number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordervet.llm.components import connected_components
from ordervet.llm.spans import Block, blocks
from ordervet.llm.staging import read_documents, splittable, staged
from ordervet.llm.words import joined_words

BLANKS = b" \t\n\v\f\r"
SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
#: Keys shared by more fingerprints than this are searched through points between them.
CROWD = 1000


def fingerprints(block: Block, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Each text's fingerprint: a bit is set if it is in over half the shingle hashes."""
    words = joined_words(block, BLANKS)
    out = np.zeros(len(block), np.uint64)
    if not len(words.rows):
        return out
    at, end = np.arange(len(words.rows)), np.searchsorted(words.rows, words.rows, "right")
    begin = np.searchsorted(words.rows, words.rows, "left")
    at = np.flatnonzero((at + n <= end) | (at == begin))
    last = np.minimum(at + n, end[at]) - 1
    text, digest = memoryview(words.text.data.tobytes()), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(
        words.starts[at].tolist(), words.ends[last].tolist())], np.uint64)
    rows, first = np.unique(words.rows[at], return_index=True)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    most = 2 * votes > np.diff(np.append(first, len(at)))[:, None]
    out[rows] = np.packbits(most, axis=1).view(np.uint64).ravel()
    return out


def _fingerprinted(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = fingerprints(block.lowered(), n).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(found)], names=["doc_id", "fingerprint"])


def _rotated(bits: str, by: int) -> str:
    return f"(shiftleft({bits}, {by}) | shiftrightunsigned({bits}, {64 - by}))" if by else bits


def _segments(distance: int) -> list[tuple[int, list[int]]]:
    """For each segment its place on the ring, and the widths of the chains from it."""
    edges = [round(64 * i / (distance + 1)) for i in range(distance + 2)]
    sizes = [b - a for a, b in zip(edges, edges[1:])] * 2
    return [(edges[i], [sum(sizes[i:i + k + 1]) for k in range(distance + 1)]) for i in range(distance + 1)]


def _keys(prints: DataFrame, distance: int, varied: bool) -> DataFrame:
    """`ring` and `key`: two neighbouring segments, also with one bit of the second changed."""
    keys = []
    for ring, (start, widths) in enumerate(_segments(distance)):
        key = f"shiftrightunsigned({_rotated('fingerprint', start)}, {64 - widths[1]})"
        changes = [0, *[1 << i for i in range(widths[1] - widths[0])]] if varied else [0]
        keys += [f"struct({ring} AS ring, {key} ^ {change}L AS key)" for change in changes]
    return prints.select("fingerprint", F.expr(f"inline(array({', '.join(keys)}))"))


def _within(distance: int) -> str:
    """Whether all chains from the shared segment on keep to their share of differing bits."""
    apart = "(x ^ y)"
    by_ring = [" AND ".join(
        f"bit_count(shiftrightunsigned({_rotated(apart, start)}, {64 - width})) <= {k + 2}"
        for k, width in enumerate(widths[2:])) or "true" for start, widths in _segments(distance)]
    cases = " ".join(f"WHEN {ring} THEN {test}" for ring, test in enumerate(by_ring))
    return f"bit_count({apart}) <= {distance} AND CASE ring {cases} END"


def _points(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """All points within `radius` bits of each fingerprint."""
    flips = np.array([sum(1 << i for i in bits) for k in range(radius + 1)
                      for bits in combinations(range(64), k)], np.uint64).view(np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            own = batch.column(0).slice(start, 256).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array((own[:, None] ^ flips).ravel()), pa.array(np.repeat(own, len(flips)))], names=["point", "x"])


def _crowd_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that have a point halfway between them.

    All fingerprints around a point are linked, so neighbours in their order are
    enough. Their number is that of the points around one fingerprint at most.
    """
    around = Window.partitionBy("point").orderBy("x")
    return (crowd.mapInArrow(partial(_points, radius=distance // 2), "point long, x long")
            .select("x", F.lag("x").over(around).alias("y")).where("y IS NOT NULL").distinct())


def similar_fingerprints(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links `x`, `y` that connect all fingerprints within `distance` bits of each other.

    `prints` has distinct, non-null `fingerprint`s. Every link is a true one, and any two
    fingerprints that are close enough are linked, if not directly, then through others.
    """
    if distance % 2 or not 2 <= distance <= 6:
        raise ValueError("distance must be 2, 4 or 6")
    index = _keys(prints, distance, varied=False)
    crowded = staged(index.groupBy("ring", "key").agg(F.count("*").alias("n")).where(f"n > {crowd}"), "crowded")
    crowded = crowded.select("ring", splittable("key").alias("key"))
    probes = _keys(prints, distance, varied=True)
    members = probes.join(crowded, ["ring", "key"], "left_semi").select("fingerprint").distinct()
    pairs = (probes.withColumnRenamed("fingerprint", "x")
             .join(index.join(crowded, ["ring", "key"], "left_anti").withColumnRenamed("fingerprint", "y"),
                   ["ring", "key"]).where(f"x < y AND {_within(distance)}").select("x", "y"))
    return pairs.unionByName(_crowd_links(members, distance))


def simhash_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Each document's fingerprint and component of similar fingerprints.

    `documents` needs `doc_id` (whole number) and `text`; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z in lower case; a text with
    fewer words than a shingle is one shingle. Returns for each row `doc_id`, `fingerprint`
    (64 bits as a whole number) and `component_id`, the smallest id that links reach, its
    own included. `distance` is how many bits may differ.

    Texts that are null, empty or blank have fingerprint 0 and are linked like others.
    Repeated rows come back as often as they occur. A row without an id is linked with
    nothing, and its `component_id` is null.
    """
    prints = staged(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_fingerprinted, n=shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    classes = staged(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")), "classes")
    links = similar_fingerprints(classes.select("fingerprint"), distance, crowd)
    found = staged(connected_components(links.toDF("u", "v"))
                   .withColumnsRenamed({"id": "fingerprint", "component_id": "root"}).join(classes, "fingerprint"), "found")
    firsts = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = found.join(firsts.select(splittable("root").alias("root"), "component_id"), "root")
    named = classes.join(linked.select("fingerprint", "component_id"), "fingerprint", "left").select(
        splittable("fingerprint").alias("fingerprint"), F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.expr("if(doc_id IS NULL, NULL, component_id)").alias("component_id"))


def simhash_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components of all documents."""
    return simhash_duplicates(read_documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
