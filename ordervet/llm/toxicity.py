"""Toxic documents, by a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: word stems that toxic ones use
and others do not, in any language. It is kept as a trie. An automaton that
walks the trie while counting edits finds words that begin with a stem, as it is
or with one edit. Changed beginnings that clean labelled documents use are no
misspellings. The words around a hit tell quotation from abuse.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.quality import held_out, labelled_sample
from ordervet.llm.staging import read_documents
from ordervet.sources.tables import table_path

#: Training reads at most this many labelled documents, chosen by hash.
SAMPLE_DOCUMENTS = 8000
STEM_LENGTHS = range(4, 11)
#: Words looked at on both sides of a hit.
CONTEXT_WORDS = 4
REPORTING = frozenset("said says wrote writes called quoted quote quotes reported word term".split())
QUOTES = frozenset("\"'«»„“”‘’")
QUOTED_SHARE = 0.25
#: A misspelled term counts nearly as much as the term itself.
MISSPELLED_SHARE = 0.9
MOST_TERMS = 2000
#: A stem in this many toxic texts is hardly there by chance.
CERTAIN_TEXTS = 8
KNOWN_WORDS = 200_000

_OUTER = string.punctuation + "«»„“”‘’¡¿…"


class LexiconAutomaton:
    """A trie of terms, walked with at most one edit.

    States are sets of trie nodes with the edits spent to reach them. They are
    built when a word first needs them and then kept. A changed beginning that
    one of the `ordinary` words has too is not taken for a misspelled term.
    """

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._start = self._state({(0, 0)})
        self._ordinary = {part for word in ordinary for end, _ in self.near(word)
                          for part in (word[:end], _beginning(word, end))}

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        """The state of these nodes, with those that skip one letter of a term."""
        skipped = {(child, 1) for node, edits in nodes if not edits
                   for child in self.children[node].values()}
        full = frozenset(nodes | {x for x in skipped if (x[0], 0) not in nodes})
        if full not in self._states:
            self._states[full] = len(self._sets)
            self._sets.append(full)
            self._moves.append({})
        return self._states[full]

    def _move(self, state: int, letter: str) -> int:
        nodes = set()
        for node, edits in self._sets[state]:
            if letter in self.children[node]:
                nodes.add((self.children[node][letter], edits))
            if not edits:
                nodes.add((node, 1))
                nodes.update((child, 1) for child in self.children[node].values())
        move = self._moves[state][letter] = self._state(nodes) if nodes else -1
        return move

    def near(self, word: str) -> list[tuple[int, str]]:
        """Ends of the word's beginnings that are at most one edit from a term, and the term."""
        state, found = self._start, []
        for end, letter in enumerate(word, 1):
            move = self._moves[state].get(letter)
            state = self._move(state, letter) if move is None else move
            if state < 0:
                break
            if close := [self.ends[n] for n, _ in self._sets[state] if n in self.ends]:
                found.append((end, min(close)))
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that begins the word, and the edits between them, 0 or 1."""
        node = 0
        for letter in word:
            node = self.children[node].get(letter, -1)
            if node < 0:
                break
            if node in self.ends:
                return self.ends[node], 0
        close = self.near(word)
        if not close or any(_beginning(word, end) in self._ordinary for end, _ in close):
            return None
        return close[0][1], 1


def _beginning(word: str, end: int) -> str:
    """The word up to `end`; a whole word is marked by a space."""
    return word[:end] if end < len(word) else word + " "


@dataclass
class Model:
    """Terms, clean words that are close to them, and the log-odds of a text by its hits."""

    terms: list[str]
    ordinary: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2))

    def __post_init__(self) -> None:
        self.automaton, self.known = LexiconAutomaton(self.terms, self.ordinary), {}

    def __reduce__(self) -> tuple:
        return Model, (self.terms, self.ordinary, self.weights)

    def hit(self, word: str) -> tuple[str, int] | None:
        if word not in self.known:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = self.automaton.find(word.strip(_OUTER))
        return self.known[word]

    def evidence(self, text: str) -> float:
        """The hits of a text; quoted and misspelled ones count in part."""
        words = text.lower().split()
        hits = {word: found for word in set(words) if (found := self.hit(word))}
        total = 0.0
        for at, word in enumerate(words) if hits else ():
            if word in hits:
                around = words[max(0, at - CONTEXT_WORDS):at + CONTEXT_WORDS + 1]
                total += ((QUOTED_SHARE if _quoted(word, around) else 1.0)
                          * (MISSPELLED_SHARE if hits[word][1] else 1.0))
        return total

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        found = np.array([self.evidence(text or "") for text in texts], float)
        return 1 / (1 + np.exp(-(_inputs(found) @ self.weights)))


def _quoted(word: str, around: list[str]) -> bool:
    return (word[0] in QUOTES or word[-1] in QUOTES
            or any(x.strip(_OUTER) in REPORTING for x in around))


def _inputs(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.minimum(evidence, 3)])


def learn_terms(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Stems that toxic texts use and others hardly do.

    A clean text with a stem counts ten times against it. All stems that still
    mark enough texts are terms; of those that begin alike, the most frequent
    and then the longest stands for the rest. Toxic texts without a term then get
    further stems, each time the one that marks most of them, two at least.
    """
    stems = [{word[:n] for word in {w.strip(_OUTER) for w in text.lower().split()}
              for n in STEM_LENGTHS if len(word) >= n and word[:n].isalpha()}
             if bad else None for text, bad in zip(texts, toxic)]
    marked = Counter(stem for found in stems if found for stem in found)
    wanted = {stem for stem, n in marked.items() if n > 1}
    clean: Counter[str] = Counter()
    for text, bad in zip(texts, toxic):
        if not bad:
            words = {w.strip(_OUTER) for w in text.lower().split()}
            clean.update({word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n} & wanted)
    left = {i: found & wanted for i, found in enumerate(stems) if found}
    gains = {s: n for s in wanted if (n := marked[s] - 10 * clean[s]) > 1}
    terms: list[str] = []
    covered: set[str] = set()
    for stem in sorted((s for s in gains if gains[s] >= CERTAIN_TEXTS),
                       key=lambda s: (gains[s], len(s), s), reverse=True)[:MOST_TERMS]:
        begins = {stem[:n] for n in STEM_LENGTHS if n <= len(stem)}
        if stem not in covered and not begins & set(terms):
            terms.append(stem)
            covered |= begins
    for i in [i for i, found in left.items() if not found.isdisjoint(terms)]:
        for stem in left.pop(i) & gains.keys():
            gains[stem] -= 1
    while gains and len(terms) < MOST_TERMS:
        best = max(gains, key=lambda s: (gains[s], len(s), s))
        if gains[best] < 2:
            break
        terms.append(best)
        for i in [i for i, found in left.items() if best in found]:
            for stem in left.pop(i) & gains.keys():
                gains[stem] -= 1
    return terms


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn terms and weights from `labels`, with `doc_id` and `label`, 0 or 1.

    Without toxic examples the lexicon is empty and no text is toxic.
    """
    rows = sorted({(r.text or "", r.label) for r in
                  labelled_sample(documents, labels, SAMPLE_DOCUMENTS).toLocalIterator()})
    texts, toxic = [text for text, _ in rows], np.array([label for _, label in rows], float)
    terms = learn_terms(texts, toxic)
    clean = {word.strip(_OUTER) for text, bad in zip(texts, toxic) if not bad for word in text.lower().split()}
    automaton = LexiconAutomaton(terms)
    model = Model(terms, sorted(word for word in clean if automaton.near(word)))
    inputs = _inputs(np.array([model.evidence(text) for text in texts], float))
    weights = np.array([-3.0, 5.0])
    for _ in range(3000 if toxic.any() else 0):
        error = 1 / (1 + np.exp(-(inputs @ weights))) - toxic
        weights -= 0.5 * (inputs.T @ error / len(toxic) + 1e-4 * weights)
    return Model(model.terms, model.ordinary, weights)


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """`doc_id` and `score`, the chance that its whole text is toxic, of each row.

    Null and empty texts have no hits and the lowest score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() for x in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.scores(texts), pa.float64())],
                names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out."""
    documents = read_documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out(5, 0))
    model = fit_toxicity(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows whose `text` scores below the limit, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(x.as_py() for x in batch.column(text))
            yield batch.filter(pa.array(scores < limit, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
