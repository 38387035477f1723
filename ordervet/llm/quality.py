"""A quality classifier on learned subword embeddings.

Words and character n-grams are hashed to rows of an embedding table. A
document is the average of its rows, and a softmax layer turns that into class
probabilities; both are trained together by stochastic gradient descent. For
two classes the trained model comes down to one number a row, so scoring a
document of any length is a sum over its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.spans import Block, blocks, mix
from ordervet.llm.staging import read_documents, staged
from ordervet.sources.tables import table_path

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (2, 4)
EPOCHS = 12
RATE = 2.0
#: Training reads at most this many labelled documents, chosen by hash, and all of their text.
SAMPLE_DOCUMENTS = 6000


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and n-grams of a block, and the text that holds each.

    N-grams are of characters and stay within a word. A word that repeats one of
    the last three counts as a feature of its own kind as well.
    """
    starts, ends = block.words()
    hashes, rows = block.hashes(starts, ends), block.rows_of(starts)
    found, owners = [hashes], [rows]
    for back in (1, 2, 3):
        again = np.flatnonzero((hashes[back:] == hashes[:-back]) & (rows[back:] == rows[:-back])) + back
        found.append(np.full(len(again), back, np.uint64))
        owners.append(rows[again])
    letters = np.flatnonzero((block.data & 0xC0) != 0x80)
    after = np.append(letters, len(block.data))
    word = np.searchsorted(starts, letters, "right") - 1
    within = (word >= 0) & (letters < ends[word]) if len(starts) else np.zeros(len(letters), bool)
    letters, word = letters[within], word[within]
    last = after[1:][within]
    for n in NGRAMS:
        if len(letters) >= n:
            full = np.flatnonzero(word[:len(word) - n + 1] == word[n - 1:])
            found.append(block.hashes(letters[full], last[full + n - 1]) + np.uint64(n))
            owners.append(rows[word[full]])
    return ((mix(np.concatenate(found)) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate(owners))


@dataclass
class Model:
    """What each hashed n-gram adds to the log-odds of label 1, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = []
        for block in blocks(texts):
            ids, rows = features(block)
            total = np.bincount(rows, self.weights[ids], len(block))
            out.append(total / np.maximum(np.bincount(rows, minlength=len(block)), 1))
        return 1 / (1 + np.exp(-(np.concatenate([np.zeros(0), *out]) + self.bias)))


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> Model:
    """Fit embeddings and softmax layer to documents given as distinct n-gram ids with their shares."""
    random = np.random.default_rng(seed)
    table = random.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = random.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    steps, step = EPOCHS * max(len(samples), 1), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(samples)):
            ids, shares = samples[i]
            if not len(ids):
                continue
            rate = RATE * (1 - step / steps) / 10
            step += 1
            hidden = shares @ table[ids]
            logits = hidden @ layer + bias
            chances = np.exp(logits - logits.max())
            error = chances / chances.sum()
            error[labels[i]] -= 1
            table[ids] -= rate * (layer @ error)
            layer -= rate * np.outer(hidden, error)
            bias -= rate * error
    return Model((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct n-gram ids, ascending, and how often each occurs."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            ids, rows = features(block)
            found, counts = np.unique(rows.astype(np.int64) * BUCKETS + ids, return_counts=True)
            offsets = pa.array(np.searchsorted(found, np.arange(len(block) + 1) * BUCKETS).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)),
                 *[pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (found % BUCKETS, counts)]],
                names=["label", "ids", "counts"])


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """`label` and `text` of at most `most` labelled documents, chosen by hash.

    `labels` has `doc_id` and `label`, 0 or 1; rows with null in either are left out.
    """
    rows = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label"))
    rows = staged(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labelled")
    return documents.select("doc_id", F.col("text").cast("string")).join(rows, "doc_id").select("label", "text")


def fit_quality(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on labelled documents: `labels` has `doc_id` and `label`, 0 or 1.

    Without labelled documents the model gives every text one half.
    """
    rows = (labelled_sample(documents, labels, SAMPLE_DOCUMENTS)
            .mapInArrow(_samples, "label int, ids array<int>, counts array<int>").toArrow().combine_chunks())
    known = rows.column("label").to_numpy()
    ids, counts = ([x.values.to_numpy() for x in rows.column(c)] for c in ("ids", "counts"))
    # The same order, and so the same model, however the documents lie in files.
    order = sorted(range(len(ids)), key=lambda i: (known[i], ids[i].tobytes(), counts[i].tobytes()))
    return train([(ids[i], counts[i] / counts[i].sum()) for i in order], known[order] if order else known)


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """`doc_id` and `score`, the chance of label 1, of each row's whole text.

    Null and empty texts get the score of a text without n-grams.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known.value.scores(batch.column(1)))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out."""
    documents = read_documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out(4, 2))
    model = fit_quality(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return score_quality(documents, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
