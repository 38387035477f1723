"""Benchmark questions in documents, also with other numbers, names or units.

Both sides are turned into templates: numbers, names (here all words with one
leading capital) and units become typed placeholders, other words lose their
case and outer punctuation. Items also have a template without names, for
documents in capitals. Windows of
template words are joined by hash. A document holds an item if it has three
quarters of the item's windows and fills the item's slots consistently: a value
that the question repeats must be repeated in the document too. Each place where
the item may stand is judged by itself, as a document can hold several variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.spans import SHINGLE_WORDS, Block, blocks, mix
from ordervet.llm.staging import read_documents, splittable, staged
from ordervet.sources.tables import table_path

LEAST_SHARE = 0.75
#: Places in the table of window hashes that scans carry: at most 4 million
#: numbers, whatever the size of the benchmark.
FILTER_PLACES = 1 << 22

UNITS = ("mm cm m km mg g kg t ml l s ms min h hr hrs sec secs second seconds minute minutes hour "
         "hours day days week weeks month months year years inch inches foot feet mile miles ounce "
         "ounces pound pounds meter meters metre metres kilometer kilometers gram grams kilogram "
         "kilograms liter liters litre litres dollar dollars euro euros cent cents percent").split()

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 22, 33))
_DDL = "id long, at long, template long, slots array<long>"
_SCHEMA = pa.schema([("id", pa.int64()), ("at", pa.int64()), ("template", pa.int64()),
                     ("slots", pa.list_(pa.int64()))])


def _unit_hashes() -> np.ndarray:
    block = next(blocks(pa.array([" ".join(UNITS)])))
    return np.sort(block.hashes(*block.words()))


def _small_letters(block: Block) -> Block:
    """The block with the Latin capitals of UTF-8 text in lower case."""
    small = block.lowered()
    accented = np.flatnonzero((block.data[:-1] == 0xC3) & (block.data[1:] >= 0x80)
                              & (block.data[1:] <= 0x9E) & (block.data[1:] != 0x97))
    small.data[accented + 1] += 32
    return small


def _template(block: Block, names: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's row, its template word and, for placeholders, its value (else 0)."""
    starts, ends = block.words()
    rows = block.rows_of(starts)
    data, last = block.data, ends.copy()
    while len(outer := np.flatnonzero(_PUNCTUATION[data[last - 1]] & (last > starts + 1))):
        last[outer] -= 1
    first = starts.copy()
    while len(outer := np.flatnonzero(_PUNCTUATION[data[first]] & (first < last - 1))):
        first[outer] += 1
    values = _small_letters(block).hashes(first, last)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    number = digits[last] > digits[first]
    capital = (data[first] >= 65) & (data[first] <= 90)
    second = data[np.minimum(first + 1, len(data) - 1)]
    inner = (last > first + 1) & (second >= 97)
    name = capital & inner & ~number & names
    units = _unit_hashes()
    unit = units[np.minimum(np.searchsorted(units, values), len(units) - 1)] == values
    words = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], values)
    return rows, words, np.where(number | name | unit, values, np.uint64(0))


def _windows(batches: Iterator[pa.RecordBatch], n: int,
             known: np.ndarray | None = None, names: bool = True) -> Iterator[pa.RecordBatch]:
    """Template windows of each text and the words before them, those in the table `known` if given."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            if not len(block.data):
                continue
            rows, words, values = _template(block, names)
            if not len(words):
                continue
            bounds = np.searchsorted(rows, np.arange(len(block) + 1))
            size = np.diff(bounds)[rows]
            at = np.arange(len(words))
            kept = np.flatnonzero((at + n <= bounds[rows + 1]) | ((size < n) & (at == bounds[rows])))
            total, slots = np.zeros(len(kept), np.uint64), np.zeros((len(kept), n), np.uint64)
            for j in range(n):
                inside = kept + j < bounds[rows[kept] + 1]
                here = np.minimum(kept + j, len(words) - 1)
                total = mix(total + np.where(inside, words[here], np.uint64(1)))
                slots[:, j] = np.where(inside, values[here], np.uint64(0))
            if known is not None:
                hit = known[(total % np.uint64(FILTER_PLACES)).astype(np.int64)]
                kept, total, slots = kept[hit], total[hit], slots[hit]
            if not len(kept):
                continue
            ids = batch.column(0).slice(block.first, len(block)).take(pa.array(rows[kept]))
            flat = pa.array(slots.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays([
                ids.cast(pa.int64()), pa.array(kept - bounds[rows[kept]], pa.int64()), pa.array(total.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1, dtype=np.int32) * n), flat),
            ], schema=_SCHEMA)


def _places() -> Column:
    """The places in a document to which a found window may belong.

    The item would start `at - item_at` words into the document. Windows with the
    same start are one place. So that added or left out words do not split an
    item, starts within half its length of each other also share a place, and so
    does the whole document.
    """
    return F.expr("""array(
        struct(0 AS width, at - item_at AS start),
        struct(1 AS width, bigint(floor(2 * (at - item_at) / windows)) AS start),
        struct(1 AS width, bigint(floor(2 * (at - item_at) / windows)) - 1 AS start),
        struct(2 AS width, 0L AS start))""")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window_words: int = SHINGLE_WORDS,
                      least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    `documents` has `doc_id` and `text`, `benchmark` has `item_id` and `text`.
    Returns `doc_id`, `item_id`, `windows` (of the item), `found` (of them in the
    document, at least `least_share`) and `slots` (different values in the item's
    placeholders that were found). In one place at least, the document keeps each of
    these values or puts one other value in its place. Texts shorter than a window count as one
    window; null and blank texts match nothing. Rows without an id are ignored,
    and rows that share one are read together.
    """
    asked = benchmark.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("string"))
    forms = [asked.mapInArrow(partial(_windows, n=window_words, names=names), _DDL)
             .select(F.col("id").alias("item_id"), F.lit(names).alias("names"), F.col("at").alias("item_at"), "template", "slots")
             for names in (True, False)]
    items = staged(forms[0].unionByName(forms[1]).distinct(), "templates")
    known = np.zeros(FILTER_PLACES, bool)
    known[items.select(F.expr(f"int(pmod(template, {FILTER_PLACES})) AS place"))
          .distinct().toArrow().column(0).to_numpy()] = True
    known = documents.sparkSession.sparkContext.broadcast(np.packbits(known))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _windows(batches, window_words, np.unpackbits(known.value).astype(bool))

    found = staged(documents.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string"))
                   .mapInArrow(scan, _DDL).select(F.col("id").alias("doc_id"), "at", "template",
                                                  F.col("slots").alias("filled")), "windows")
    # Pairs are found by different templates alone: a table of numbers repeats one all over.
    key = ["doc_id", "item_id", "names"]
    asked = items.groupBy("item_id", "names", "template").agg(F.lit(1).alias("one"))
    sizes = asked.groupBy("item_id", "names").agg(F.count("one").alias("windows"))
    pairs = staged(found.groupBy("doc_id", "template").agg(F.lit(1).alias("in_doc"))
                   .join(asked, "template").select(*key, "template"), "pairs")
    likely = (pairs.groupBy(*key).agg(F.count("template").alias("in_all"))
              .join(sizes, ["item_id", "names"]).where(F.col("in_all") >= least_share * F.col("windows"))
              .select(splittable("doc_id").alias("doc_id"), *key[1:], "windows", "in_all"))
    chosen = pairs.join(likely, key).withColumn("doc_id", splittable("doc_id"))
    placed = staged(found.join(chosen, ["doc_id", "template"]).join(items, ["item_id", "names", "template"])
                    .withColumn("place", F.explode(_places())), "places")
    key += ["place"]
    whole = (placed.groupBy(*key, "template").agg(F.first("windows").alias("windows"), F.first("in_all").alias("in_all"))
             .groupBy(*key).agg(F.count("windows").alias("here"), F.first("windows").alias("windows"),
                                F.first("in_all").alias("found"))
             .where(F.col("here") >= least_share * F.col("windows")))
    kept = (placed.select(*key, F.explode(F.arrays_zip("slots", "filled")).alias("pair"))
            .where("pair.slots != 0").groupBy(*key, "pair.slots")
            .agg(F.expr("min(pair.filled) = max(pair.filled) OR bool_or(pair.filled = pair.slots)")
                 .cast("int").alias("one"))
            .groupBy(*key).agg(F.count("one").alias("slots"),
                               F.sum("one").alias("consistent")))
    return (whole.join(kept, key, "left").where("slots IS NULL OR consistent = slots")
            .groupBy("doc_id", "item_id").agg(
                F.max(F.struct("found", "windows", F.coalesce("slots", F.lit(0)).alias("slots"))).alias("best"))
            .select("doc_id", "item_id", "best.windows", "best.found", "best.slots"))


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return benchmark_matches(read_documents(spark, folder),
                             spark.read.parquet(table_path(folder, "benchmark")))
