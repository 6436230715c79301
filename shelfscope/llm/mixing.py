"""Mix documents from several sources to target weights, with a cap on repetition.

Targets come from capped water-filling: the word budget is shared by weight, a
source that would be repeated more than ``max_epochs`` times is clamped there,
and what it can't take is shared among the others by weight, until no source is
above its cap.

A source's target is met by whole repetitions of all its documents plus a
fraction: its documents, put in a seeded random order, are taken once more until
the target is reached, and the document in which that happens gives only its
first words. To find that place in a source of any size, the random order is cut
into ``BUCKETS`` equal parts; only the part in which the target falls is ever
sorted, the others are known by their sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import WORD, read_table, small_side
from shelfscope.session import materialize

BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A join key that keeps NULL apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``(source, weight)``: the given weights in turn for the sources in code-point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sources.select("source").distinct().select("source", turn.cast("double").alias("weight"))


def fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source_size, weight, ...)`` rows by capped water-filling.

    The level is the number of words per unit of weight. Each round clamps the
    sources that the level lifts to their cap and raises the level for the
    rest; a clamped source stays clamped, so the rounds end.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        capped, open_weight, now = sources.agg(
            F.sum(F.when(full, F.col("source_size")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.count_if(full)).first()
        if not open_weight or now == clamped:
            break
        level, clamped = max(0.0, budget - capped * max_epochs) / open_weight, now
    return sources.withColumn("target", F.least(cap, F.col("weight") * level) if open_weight else cap)


@dataclass
class Mix:
    """What each source gives: ``sources`` per source, ``last`` for documents near where a source's target is met."""

    sources: DataFrame
    last: DataFrame
    seed: int

    def order(self) -> Column:
        return F.xxhash64(F.lit(self.seed), F.col("doc_id"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size``, ``target`` and ``taken`` to documents with ``doc_id``, ``source`` and ``size``."""
        last = self.last.select(F.col("doc_id").alias("_doc"), F.col("size").alias("_words"), F.col("key").alias("_from"), F.col("extra"))
        met = (docs.withColumns({"key": source_key(F.col("source")), "part": part_of(self.order())})
               .join(small_side(self.sources), "key")
               .join(small_side(last), (F.col("doc_id") == F.col("_doc")) & (F.col("size") == F.col("_words")) & (F.col("key") == F.col("_from")), "left"))
        once_more = F.when(F.col("part") < F.col("last_part"), F.col("size")).when(
            F.col("part") == F.col("last_part"), F.coalesce("extra", F.lit(0))).otherwise(0)
        return met.select(*docs.columns, "source_size", "target", (F.col("epochs") * F.col("size") + once_more).cast("long").alias("taken"))


def part_of(order: Column) -> Column:
    return F.pmod(F.shiftright(order, 40), F.lit(BUCKETS))


def plan_mix(sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float, seed: int = 0) -> Mix:
    """Decide what each source gives to a mix of ``budget_share`` times all words.

    ``sizes`` has a row ``(doc_id, source, size)`` per document, ``weights``
    ``(source, weight)`` with weights above 0. A source without a weight gives
    nothing.
    """
    sizes = sizes.select("doc_id", source_key(F.col("source")).alias("key"), "size")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    parts = materialize(sizes.groupBy("key", part_of(order).alias("part")).agg(F.sum("size").alias("words")))
    weighed = weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    totals = materialize(parts.groupBy("key").agg(F.sum("words").alias("source_size"))
                         .join(weighed, "key", "left").fillna(0.0, ["weight"]).withColumn("source_size", F.col("source_size").cast("long")))
    everything = totals.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = fill(totals.where("weight > 0"), budget_share * everything, max_epochs).unionByName(
        totals.where("weight <= 0").withColumn("target", F.lit(0.0)))
    goal = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("epochs", whole).withColumn("rest", goal - F.col("epochs") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("key").orderBy("part")) - F.col("words")
    reached = (parts.withColumn("before", before).join(targets.select("key", "rest"), "key")
               .where("before <= rest").groupBy("key").agg(F.max_by(F.struct("part", "before"), "part").alias("end")))
    sources = materialize(targets.join(reached, "key").select(
        "key", "source_size", "target", "epochs", (F.col("rest") - F.col("end.before")).alias("left"), F.col("end.part").alias("last_part")))
    earlier = F.coalesce(F.sum("size").over(Window.partitionBy("key").orderBy("at", "doc_id", "size")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (sizes.withColumns({"at": order, "part": part_of(order)}).join(small_side(sources.select("key", "left", "last_part")), "key")
            .where("part = last_part").withColumn("earlier", earlier)
            .select("doc_id", "key", "size", F.greatest(F.lit(0), F.least("size", F.col("left") - F.col("earlier"))).alias("extra")))
    return Mix(sources, materialize(last.where("extra > 0").groupBy("doc_id", "key", "size").agg(F.max("extra").alias("extra"))), seed)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words the mix takes of each document.

    Without ``weights`` the sources weigh 3, 1 and 2 in turn (see
    ``cycled_weights``). NULL is a source of its own, NULL texts have size 0,
    and no document gives more than ``max_epochs`` times its size, rounded up
    to whole repetitions. The same table and seed give the same mix, however
    it is partitioned. Document ids are taken to be unique; rows that repeat
    an id, source and size share that document's luck.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    weights = cycled_weights(sizes) if weights is None else weights
    mix = plan_mix(sizes, weights, budget_share, max_epochs, seed)
    return mix.apply(sizes).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` with a row per repetition, numbered by ``epoch`` from 1.

    A document that is taken in part gives its first words, joined by spaces,
    in its last repetition. An input column named ``epoch`` is replaced.
    """
    docs = docs.drop("epoch")
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(sized.drop("doc"))
    mix = plan_mix(sizes, cycled_weights(sizes) if weights is None else weights, budget_share, max_epochs, seed)
    repeated = mix.apply(sized).where("taken > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words_left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0)), F.lit(1), words_left.cast("int")), " ")
    text = F.when(words_left < F.col("size"), first_words).otherwise(F.col("doc.text")).alias("text")
    return repeated.select(*[text if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns], "epoch")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn, 150% of all words, at most two epochs."""
    return mix_sources(read_table(spark, folder, "documents"), budget_share=1.5, max_epochs=2.0)
