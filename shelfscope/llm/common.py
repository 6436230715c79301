"""Helpers that several text operators share: readers, splits and connected groups."""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import materialize, ship_package

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


@functools.cache
def lower_case_points(categories: str = "LM") -> np.ndarray:
    """For each code point its lower-case form if its Unicode category starts with one of these letters, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if unicodedata.category(char)[0] in categories:
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; Python workers get this package."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` equal parts a document falls in: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents, to learn from.

    Takes the documents that ``learn`` (over ``doc_id``) allows and whose ids
    hash lowest, so the sample is repeatable and spread over the table. NULL
    labels are left out and NULL texts count as empty.
    """
    chosen = (labels.where(F.col(label).isNotNull() & learn).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"))


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), x.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))


def small_side(table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``table`` to be broadcast in a join if it has at most ``max_rows`` rows, else as it is.

    For materialized tables of a few short columns. Larger ones are left to a
    shuffled join, which splits hot keys at run time.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected groups of an undirected graph given as rows ``(a, b)`` of long ids.

    Returns ``(node, root)`` for every node that has a link to another one;
    ``root`` is the smallest id of its group. Each round hangs all larger
    neighbours of a node on its smallest neighbour, then does the same among
    the smaller ones, until every node hangs on its root. Neighbours are only
    ever reduced to their minimum, so a node with a great many links costs a
    partial aggregation, never a list. Links of a node to itself and rows with
    a NULL are ignored.
    """
    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """Hang each node's larger (or smaller) neighbours on its smallest one."""
        ends = both_ways(edges) if larger else edges
        least = ends.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("c"), F.least("a", "m").alias("m"))
        met = ends.join(least, ends["a"] == least["c"])
        if larger:
            hung = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            hung = met.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select(F.col("c").alias("a"), F.col("m").alias("b")))
        return hung.where("a != b").distinct()

    def mark(edges: DataFrame):
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = mark(edges)
    for _ in range(max_rounds):
        edges = materialize(hang(hang(edges, larger=True), larger=False))
        now = mark(edges)
        if now == seen:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        seen = now
    raise RuntimeError(f"groups did not settle within {max_rounds} rounds")
