"""Toxicity from a weighted lexicon that sees through disguised spelling.

Texts are folded first: lower case, accents removed, look-alike letters of other
scripts and digits that stand for letters replaced. An Aho-Corasick automaton
then finds all lexicon terms in one pass. Terms are words or
beginnings of words, so inflected forms and compounds are found too. Hits inside an exception phrase
("trash can") don't count. The weights of the hits, by themselves and per word
of the text, give the score.

The lexicon is learned: a term's weight is how much more often toxic documents
hold it than clean ones, on a log scale. So are exceptions: a term with its
neighbour is harmless if clean documents hold the two far more often.
"""

from __future__ import annotations

import functools
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import code_points, fold, labelled_sample, logistic, probability, read_table

# Letters and digits that are drawn like, or used for, the Latin letters below them.
LOOKS_LIKE = str.maketrans("0134578@$аеорсухіѕјкмтнвαοεικνρτυχ",
                           "oieastbasaeopcyxisjkmthbaoeikvptux")
# Harmless phrases that hold a term, besides those that are learned.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "pathetic fallacy", "idiot proof", "scum of the pond")
# Labelled documents learned from at most, and terms kept at most.
SAMPLE_DOCS = 12_000
MOST_TERMS = 20_000
WORD_CHARS = 3                       # of the shortest word learned
TERM_CHARS = range(4, 13)            # of the beginnings learned; shorter ones fit too many words
SPACE = 32


@functools.cache
def folded_points() -> np.ndarray:
    """For each code point the folded letter's, or a space's."""
    table = np.full(0x110000, SPACE, np.uint32)
    for point in range(0x30000):
        char = chr(point).lower()[0].translate(LOOKS_LIKE)
        base = unicodedata.normalize("NFKD", char)[0].translate(LOOKS_LIKE)
        if base.isalpha():
            table[point] = ord(base)
    return table


def folded(text: str | None) -> str:
    """Folded words between single spaces, one at either end."""
    points = folded_points()[code_points(f" {text or ''} ")]
    kept = points != SPACE
    kept[:-1] |= points[1:] != SPACE                 # of several spaces only the last
    kept[-1] = True
    return points[kept].tobytes().decode("utf-32-le")


def terms(text: str) -> set[str]:
    """Beginnings of the words of a folded text, and whole words with a space at their end."""
    words = {w for w in text.split() if len(w) >= WORD_CHARS}
    return {w[:n] for w in words for n in TERM_CHARS if n <= len(w)} | {f"{w} " for w in words}


@dataclass(frozen=True)
class Lexicon:
    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, ...] = ()


@functools.lru_cache(maxsize=2)
def automaton(weights: tuple, exceptions: tuple) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in weights:
        found.add_word(f" {term}", (len(term), weight))
    for phrase in exceptions:
        start = folded(phrase)[:-1]                  # its last word may go on, as in a plural
        found.add_word(start, (len(start) - 1, None))
    if len(found):
        found.make_automaton()
    return found


def measure(text: str | None, lexicon: Lexicon) -> tuple[float, float]:
    """Weight of the terms found, per word and in all, on log scales.

    Of several terms at the start of one word the heaviest counts.
    """
    words = folded(text)
    machine = automaton(lexicon.weights, lexicon.exceptions)
    hits: dict[int, float] = {}
    harmless = []
    for end, (size, weight) in machine.iter(words) if len(machine) else ():
        start = end - size + 1
        if weight is None:
            harmless.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    starts, reach = [a for a, _ in sorted(harmless)], list(accumulate((b for _, b in sorted(harmless)), max))
    total = sum(w for at, w in hits.items() if not ((n := bisect_right(starts, at)) and at <= reach[n - 1]))
    return float(np.log1p(1000 * total / words.count(" "))), float(np.log1p(total))


def learn_weights(sample: DataFrame, min_docs: int = 3, min_weight: float = 2.0, most_terms: int = MOST_TERMS) -> dict[str, float]:
    """Weights of the terms that toxic documents of ``(doc_id, text, label)`` prefer.

    Of equal texts with the same label one counts. A term needs ``min_docs``
    toxic documents, however many there are in all, so rare words are learned
    too; if a shorter beginning is as telling, it replaces the longer ones.
    """
    rows = (telling(sample, terms).where((F.col("toxic") >= min_docs) & (F.col("weight") >= min_weight))
            .orderBy(F.desc("weight"), "term").limit(most_terms).collect())
    found = {r.term: r.weight for r in rows}
    return {t: w for t, w in found.items() if not any(found.get(t[:n], -1.0) >= w for n in range(1, len(t)))}


def telling(sample: DataFrame, parts: Callable[[str], set[str]]) -> DataFrame:
    """``(term, clean, toxic, weight)``: documents of each label that hold the ``parts`` of a folded text, and the log of their ratio."""
    distinct = sample.select("text", "label").distinct()

    def count(batches):
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found[1 if label else 0].update(parts(folded(text)))
            names = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([found[k][t] for t in names], pa.int64()) for k in (0, 1))],
                                             names=["term", "clean", "toxic"])

    n = {r.label: r["count"] for r in distinct.groupBy("label").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    return (distinct.mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).withColumn("weight", weight))


def learn_exceptions(sample: DataFrame, weights: dict[str, float], min_docs: int = 3, max_weight: float = -1.0) -> list[str]:
    """Pairs of words with a term in one of them that clean documents of ``(doc_id, text, label)`` prefer."""
    lexicon = tuple(sorted(weights.items()))

    def phrases(text: str) -> set[str]:
        machine, found = automaton(lexicon, ()), set()
        # The space before each word that begins with a term.
        for start in {end - size for end, (size, _) in (machine.iter(text) if len(machine) else ())}:
            before, after = text.rfind(" ", 0, start), text.find(" ", start + 1)
            later = text.find(" ", after + 1)
            found |= {text[before + 1:after]} if before >= 0 else set()
            found |= {text[start + 1:later]} if later >= 0 else set()
        return found

    return sorted(telling(sample, phrases).where((F.col("clean") >= min_docs) & (F.col("weight") <= max_weight)).toPandas().term)


def learn(docs: DataFrame, labels: DataFrame, allowed: Column, exceptions: tuple[str, ...] = EXCEPTIONS, sample_docs: int = SAMPLE_DOCS) -> Lexicon:
    """Learn the lexicon and its score from ``labels.toxic`` (0 or 1) of documents that ``allowed`` admits."""
    sample = labelled_sample(docs, labels, "toxic", allowed, sample_docs)
    weights = learn_weights(sample)
    exceptions = (*exceptions, *learn_exceptions(sample, weights))
    lexicon = Lexicon(tuple(sorted(weights.items())), exceptions)

    def sizes(batches):
        for batch in batches:
            rows = [measure(t, lexicon) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.float64()) for k in (0, 1)] + [batch.column(1)], names=["a", "b", "label"])

    rows = np.array(sorted(map(tuple, sample.select("text", "label").mapInArrow(sizes, "a double, b double, label int").collect())), float).reshape(-1, 3)
    return Lexicon(lexicon.weights, exceptions, tuple(logistic(rows[:, :2], rows[:, 2]).tolist()))


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)``: the probability that each text is toxic; NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches):
        curve = np.array(shared.value.curve)
        for batch in batches:
            rows = np.array([measure(t, shared.value) for t in batch.column(1).to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(rows, curve))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the documents is never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score(docs, learn(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
