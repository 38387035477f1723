"""Fill-in-the-middle training texts.

One full match of a repeated unit keeps the end of every repetition. The list of
these ends gives the number of units and both places where a text is cut, so no
text is walked unit by unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.staging import read_documents

#: A unit is a word of ASCII letters or any other single character.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
#: Marks before the prefix, the suffix and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are rearranged, and of 100 of these so many start with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20
#: Rows that are returned at once.
ROWS = 256

_DDL = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def rearranged(text: str, draw: str, share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple:
    """Number of units, form, lengths of prefix and middle, and the new text.

    `draw` has at least 32 hexadecimal digits; every 8 of them make one choice:
    both cuts, whether the text is rearranged at all, and in which order.
    """
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    first, second, third, fourth = (int(draw[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or third % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (ends[cut - 1] if cut else 0 for cut in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if fourth % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def _rows(batches: Iterator[pa.RecordBatch], share: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.large_string()]
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            found = [rearranged(text, draw, share, suffix_first)
                     for text, draw in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *columns],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(documents: DataFrame, seed: int = 1, share: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Rearrange texts so that a model learns to fill in their middle.

    `documents` needs `doc_id` (whole number) and `text`; other columns are ignored.
    Returns for each row `doc_id`, `n` (units), `form`, `prefix_chars` and
    `middle_chars` (code points) and `output`. The form is `psm` or `spm` by the order
    of the parts, or `plain` for texts that stay as they are: 100 - `share` percent of
    them, empty ones and those that hold a mark. Null texts are empty. Choices follow
    from seed and `doc_id` alone: reruns agree, and rows with equal ids, null among
    them, get the same draws.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))), 256)
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")), draw).mapInArrow(
        partial(_rows, share=share, suffix_first=suffix_first), _DDL)


def restored(output: Column, form: Column) -> Column:
    """The text from which `fill_in_middle` made an output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forms and digests of all documents' fill-in-the-middle texts."""
    return fill_in_middle(read_documents(spark, folder)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
