"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last one returns the mix. Stages are written
as Parquet and read again, so a lost executor never sends the work back further
than one stage.

Documents need ``doc_id``, ``text``, ``lang`` and ``source``; other columns,
whatever their names, pass through. An id stands for one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import read_table
from shelfscope.llm.files import remove_folder, scratch_folder
from shelfscope.llm.languages import UNKNOWN, identify, sample_texts
from shelfscope.llm.leaks import mark_leaks
from shelfscope.llm.mixing import mixed_documents
from shelfscope.llm.near_copies import near_copies
from shelfscope.llm.secrets import redact
from shelfscope.session import materialize


def packed(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns in one, so that an operator's new columns meet none of theirs."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("_others"))


def unpacked(table: DataFrame, columns: list[str], **replaced) -> DataFrame:
    return table.select(*(replaced.get(c, F.col("text" if c == "text" else f"_others.`{c}`")).alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language at all (no text, or not a single letter) and name the others'.

    A document without a language label gets the predicted one. Where no document has a
    label, there is nothing to learn from, and texts with any letter stay as they are. Repeated rows are judged alike.
    """
    samples = sample_texts(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify(packed(docs), samples).where(F.col("lang_pred") != UNKNOWN)
    return unpacked(judged, docs.columns, lang=F.coalesce("_others.lang", "lang_pred"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near copies the document with the smallest id, and of rows that repeat an id one.

    Documents without an id can't be told apart and stay.
    """
    rows = near_copies(docs, shingle=3, radius=2).where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.col("component_id") != F.col("doc_id")).alias("copy"), (F.count(F.lit(1)) > 1).alias("repeated"))
    marked = materialize(rows.where("copy or repeated"))
    kept = docs.join(marked.where("copy").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = marked.where("repeated and not copy").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item; NULL and repeated rows are judged like any other."""
    marked = mark_leaks(packed(docs), read_table(spark, sf_dir, "benchmark"))
    return unpacked(marked.where(F.size("leaks") == 0), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, and ``n_chars``, if there is one, counts the new text."""
    masked = redact(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row per document and repetition, sources at their target weights."""
    return mixed_documents(docs, budget_share=1.5, max_epochs=2.0)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the mix.

    What a stage wrote is removed once the next one is written; the mix stays, as the result is read from it.
    """
    docs = read_table(spark, sf_dir, "documents")
    before = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_folder(spark, before)
        before = folder
    return docs
