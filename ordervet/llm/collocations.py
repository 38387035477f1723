"""Frequent phrases and how firmly their words belong together.

Every run of up to four words gets a Rabin-Karp fingerprint: prefix sums of a
polynomial over a block of texts give the hash of any span in it with two lookups.
The corpus is read twice. The first time counts words and pairs; a longer phrase
can only be frequent if all pairs in it are, so the second time drops most phrases
before they are shuffled, by a bit table of fixed size. What is shuffled are
fingerprints with a count, a pointer to a text that holds the phrase, and a second,
independent hash. Only frequent phrases are then looked up in the texts they point
to. Where the second hashes of a fingerprint differ, several phrases share it, and
these are counted again by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordervet.llm.spans import Block, blocks, mix
from ordervet.llm.staging import read_documents, staged, staged_matches
from ordervet.llm.words import Words, joined_words

BLANKS, STOPS = b" \t", b".,;:!?\n\v\f\r"
LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one around it has at least this share of its count.
ABSORBED_PERCENT = 80
PER_LANGUAGE = 2000
#: Size of the table of frequent pairs: 16 MB. With more than some ten million of
#: them it lets more rare phrases through, which costs disk but changes no result.
TABLE_BITS = 27
#: Numbers that are held to combine them before they are sent on: four for each phrase that is followed up.
BATCH = 1 << 22

_PRIME, _RADIX = (1 << 31) - 1, 1_000_003
_PRIME_VALUES = np.random.default_rng(31).integers(1, _PRIME, 256, dtype=np.uint64)
_GROUPS = 64


@cache
def _prime_powers(base: int, digits: int) -> np.ndarray:
    """The first 2 ** digits powers of a base modulo the prime."""
    out = np.ones(1, np.uint64)
    for _ in range(digits):
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), _PRIME)) % _PRIME])
    return out


class Phrases:
    """The phrases of a block of texts, with fingerprints that also depend on a salt."""

    def __init__(self, block: Block, salts: pa.Array, bits: int) -> None:
        self.words: Words = joined_words(block.lowered(), BLANKS, STOPS)
        self.salts = mix(salts.slice(block.first, len(block)).to_numpy().view(np.uint64))
        self.shift = np.uint64(64 - bits)

    def places(self, n: int) -> np.ndarray:
        """Indexes of words that start a phrase of n words."""
        pieces = self.words.pieces
        return np.flatnonzero(pieces[:max(0, len(pieces) - n + 1)] == pieces[n - 1:])

    def fingerprints(self, at: np.ndarray, n: int) -> np.ndarray:
        words = self.words
        hashes = words.text.hashes(words.starts[at], words.ends[at + n - 1])
        return mix(hashes + self.salts[words.rows[at]]) >> self.shift

    def empty(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrase without words, which stands before each word: fingerprints and counts by text."""
        return mix(self.salts) >> self.shift, np.bincount(self.words.rows, minlength=len(self.salts))

    def checks(self, at: np.ndarray, n: int) -> np.ndarray:
        """A second polynomial hash, modulo a prime."""
        words, data = self.words, self.words.text.data
        digits = len(data).bit_length()
        terms = _PRIME_VALUES[data] * _prime_powers(_RADIX, digits)[:len(data)] % _PRIME
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        starts = words.starts[at]
        unshift = _prime_powers(pow(_RADIX, -1, _PRIME), digits)[starts]
        return (sums[words.ends[at + n - 1]] - sums[starts]) % _PRIME * unshift % _PRIME

    def spelled(self, i: int, n: int) -> bytes:
        words = self.words
        return words.text.data[words.starts[i]:words.ends[i + n - 1]].tobytes() if n else b""


def _frames(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64, copy=False)) for x in columns], names=names.split())


def _pairs(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs by fingerprint."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        held.clear()
        return _frames([found[0].view(np.int64), found[1]], "fingerprint n")

    for batch in batches:
        for block in blocks(batch.column(3)):
            phrases = Phrases(block, batch.column(2), bits)
            held += [phrases.fingerprints(phrases.places(n), n) for n in (1, 2)]
            if sum(map(len, held)) >= BATCH:
                yield counted()
    yield counted()


def _grouped(held: list[tuple]) -> pa.RecordBatch:
    """One row for each fingerprint: its count, a text that holds it, lowest and highest check."""
    prints, counts, keys, checks = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(prints)
    prints, counts, keys, checks = (x[order] for x in (prints, counts, keys, checks))
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(prints)), bool), prints[1:] != prints[:-1]]))
    if not len(first):
        return _frames([np.zeros(0, np.int64)] * 5, "fingerprint n key low high")
    return _frames([prints[first].view(np.int64), np.add.reduceat(counts, first), np.minimum.reduceat(keys, first),
                    np.minimum.reduceat(checks, first), np.maximum.reduceat(checks, first)],
                   "fingerprint n key low high")


def _hits(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints & np.uint64(64 * len(table) - 1)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def _candidates(phrases: Phrases, table: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and fingerprints of phrases whose words and pairs are all in the table."""
    paired = np.zeros(len(phrases.words.rows), bool)
    for n in range(1, longest + 1):
        at = phrases.places(n)
        for i in range(n - 1 if n > 2 else 0):
            at = at[paired[at + i]]
        prints = phrases.fingerprints(at, n)
        if n <= 2:
            kept = _hits(table, prints)
            at, prints = at[kept], prints[kept]
        if n == 2:
            paired[at] = True
        yield n, at, prints


def _occurrences(batches: Iterator[pa.RecordBatch], table: Broadcast, longest: int, bits: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for block in blocks(batch.column(3)):
            phrases, own = Phrases(block, batch.column(2), bits), keys[block.first:block.first + len(block)]
            prints, counts = phrases.empty()
            held.append((prints, counts, own, np.zeros(len(own), np.uint64)))
            for n, at, prints in _candidates(phrases, table.value, longest):
                held.append((prints, np.ones(len(at), np.int64), own[phrases.words.rows[at]], phrases.checks(at, n)))
            if 4 * sum(len(x[0]) for x in held) >= BATCH:
                yield _grouped(held)
                held = []
    if held:
        yield _grouped(held)


def _found(phrases: Phrases, wanted: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and fingerprints of all phrases whose fingerprint is in a sorted array."""
    for n in range(1, longest + 1):
        at = phrases.places(n)
        prints = phrases.fingerprints(at, n)
        kept = wanted[np.minimum(np.searchsorted(wanted, prints), len(wanted) - 1)] == prints
        yield n, at[kept], prints[kept]


def _spelled(batches: Iterator[pa.RecordBatch], longest: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The words of the phrases that point to each text."""
    for batch in batches:
        offsets = batch.column(4).offsets.to_numpy() - batch.column(4).offsets[0].as_py()
        pointers = batch.column(4).flatten()
        prints, counts = (pointers.field(i).to_numpy() for i in range(2))
        for block in blocks(batch.column(3)):
            part = slice(offsets[block.first], offsets[block.first + len(block)])
            wanted, where = np.unique(prints[part].view(np.uint64), return_index=True)
            phrases, rows = Phrases(block, batch.column(2), bits), []
            empty = phrases.empty()[0]
            for n, at, found in [(0, np.flatnonzero(np.isin(empty, wanted)), empty[np.isin(empty, wanted)]),
                                 *_found(phrases, wanted, longest)]:
                found, first = np.unique(found, return_index=True)
                total = counts[part][where[np.searchsorted(wanted, found)]]
                owner = at[first] if n == 0 else phrases.words.rows[at[first]]
                rows += [(batch.column(1)[block.first + int(row)].as_py(), phrases.spelled(i, n), a)
                         for row, i, a in zip(owner, at[first], total)]
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()),
                 pa.array(columns[2], pa.int64())], names=["lang", "phrase", "n"])


def _respelled(batches: Iterator[pa.RecordBatch], table: Broadcast, longest: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of phrases by their words, if their fingerprint may be in the table."""
    for batch in batches:
        for block in blocks(batch.column(3)):
            phrases, rows = Phrases(block, batch.column(2), bits), Counter()
            prints, counts = phrases.empty()
            for i in np.flatnonzero(_hits(table.value, prints)):
                rows[int(prints[i]), batch.column(1)[block.first + int(i)].as_py(), b""] += int(counts[i])
            for n in range(1, longest + 1):
                at = phrases.places(n)
                prints = phrases.fingerprints(at, n)
                for i, found in zip(at[_hits(table.value, prints)], prints[_hits(table.value, prints)]):
                    row = block.first + int(phrases.words.rows[i])
                    rows[int(found), batch.column(1)[row].as_py(), phrases.spelled(i, n)] += 1
            keys = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys[0], np.uint64).view(np.int64)), pa.array(keys[1], pa.string()),
                 pa.array(keys[2], pa.binary()).cast(pa.string()), pa.array(list(rows.values()), pa.int64())],
                names=["fingerprint", "lang", "phrase", "n"])


def _table(prints: DataFrame) -> Broadcast:
    """A bit table of fingerprints, put together by the executors; its size is fixed."""
    place = f"(fingerprint & {(1 << TABLE_BITS) - 1}L)"
    words = prints.groupBy(F.expr(f"shiftright({place}, 6)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({place} & 63 AS int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[words.column(0).to_numpy()] = words.column(1).to_numpy().view(np.uint64)
    return prints.sparkSession.sparkContext.broadcast(table)


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                     fingerprint_bits: int = 64) -> DataFrame:
    """All phrases of up to `longest` words that occur `least_count` times in a language.

    Returns `lang`, `phrase` (words joined by spaces) and `n`. The empty phrase stands for
    all words of a language. Counts are exact whatever the fingerprints' size.
    """
    scan = {"longest": longest, "bits": fingerprint_bits}
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "doc_id")
    texts = texts.select(F.xxhash64("doc_id", "lang", "text").alias("key"), "lang",
                         F.xxhash64("lang").alias("salt"), "text")
    pairs = staged(texts.mapInArrow(partial(_pairs, bits=fingerprint_bits), "fingerprint long, n long")
                   .groupBy("fingerprint").agg(F.sum("n").alias("n")).where(f"n >= {least_count}"), "pairs")
    found = staged(texts.mapInArrow(partial(_occurrences, table=_table(pairs), **scan),
                                    "fingerprint long, n long, key long, low long, high long")
                   .groupBy("fingerprint").agg(F.sum("n").alias("n"), F.min("key").alias("key"), F.min("low").alias("low"),
                                               F.max("high").alias("high")).where(f"n >= {least_count}"), "frequent")
    pointers = staged(found.where("low = high").groupBy("key").agg(
        F.collect_list(F.struct("fingerprint", "n")).alias("pointers")), "pointers")
    phrases = (staged_matches(texts, pointers, "key", "sources").join(pointers, "key")
               .mapInArrow(partial(_spelled, **scan), "lang string, phrase string, n long").distinct())
    shared = found.where("low != high").select("fingerprint")
    if not shared.isEmpty():
        again = (texts.mapInArrow(partial(_respelled, table=_table(shared), **scan),
                                  "fingerprint long, lang string, phrase string, n long")
                 .join(shared, "fingerprint", "left_semi").groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
        phrases = phrases.unionByName(again.where(f"n >= {least_count}"))
    return phrases


def _parts(least: int, inner: bool) -> str:
    """Runs of `least` or more of a phrase's words; `inner`: without the whole."""
    last = "size(words) - i" + (" - if(i = 0, 1, 0)" if inner else "")
    return (f"flatten(transform(sequence(0, size(words) - {least}), i -> transform("
            f"filter(sequence({least}, size(words)), k -> k <= {last}), k -> concat_ws(' ', slice(words, i + 1, k)))))")


def collocations(documents: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, most: int = PER_LANGUAGE,
                 fingerprint_bits: int = 64) -> DataFrame:
    """The firmest phrases of each language.

    `documents` needs `doc_id`, `text` and `lang`; other columns are ignored. Words are
    separated by blanks and tabs, with A-Z in lower case; a phrase does not cross line ends
    or any of `.,;:!?`. A phrase of 2 to `longest` words counts if it occurs `least_count`
    times. Cut anywhere, its parts occur `l` and `r` times; `score` is 2,000,000 times its
    own count `a` over `l + r`, rounded down, at the cut where that is lowest.

    Returns up to `most` rows for each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`,
    `n` (words in the language) and `score`. Null texts are empty, a null language is `und`,
    repeated rows count each time, and ties are in byte order of the phrase.
    """
    phrases = staged(frequent_phrases(documents, longest, least_count, fingerprint_bits)
                     .withColumn("words", F.expr("if(phrase = '', array(), split(phrase, ' '))")), "phrases")
    counts = phrases.select("lang", "phrase", "n")
    found = phrases.where("size(words) > 1").withColumnRenamed("n", "a")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = (cuts.withColumn("before", F.expr("concat_ws(' ', slice(words, 1, k))"))
            .withColumn("after", F.expr("concat_ws(' ', slice(words, k + 1, size(words) - k))")).drop("words")
            .join(counts.toDF("lang", "before", "l"), ["lang", "before"])
            .join(counts.toDF("lang", "after", "r"), ["lang", "after"]))
    score = F.expr("(cast(2000000 AS decimal(7, 0)) * cast(a AS decimal(19, 0))) div "
                   "(cast(l AS decimal(19, 0)) + cast(r AS decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    around = (found.where("size(words) > 2").select("lang", "a", F.explode(F.expr(_parts(2, inner=True))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR cast(longer AS decimal(19, 0)) * 100 < cast(a AS decimal(19, 0)) * {absorbed_percent}")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r").withColumn(
        "part", F.expr(f"pmod(xxhash64(phrase), {_GROUPS})"))
    # First within parts of a language, so that no task gets all its phrases.
    for keys in (["lang", "part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            f"rank <= {most}")
    return rows.join(counts.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in all documents."""
    return collocations(read_documents(spark, folder))
