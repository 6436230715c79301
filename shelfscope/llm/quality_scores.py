"""Quality scores from compression with dictionaries of good and of bad text.

Two Zstandard dictionaries hold passages of documents labelled good and bad. A
text is compressed with each: the dictionary that resembles it saves more bytes.
The difference of the two sizes per byte of text is turned into a probability by
a logistic curve fitted on labelled documents that are in neither dictionary. The
curve also gets the compressed share and the length, because the difference means
less for texts that repeat themselves or are short.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import fold, labelled_sample, logistic, probability, read_table

# Labelled documents learned from at most, and bytes of each dictionary.
SAMPLE_DOCS = 8_000
DICTIONARY_BYTES = 110_000
PASSAGE_CHARS = 300
LEVEL = 3


@dataclass(frozen=True)
class Model:
    """Dictionaries of bad and good text and the weights of the curve."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...] = ()


@functools.lru_cache(maxsize=4)
def compressor(sample: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False)


def measure(text: bytes | None, model: Model) -> tuple[float, ...]:
    """What the curve is fitted on: normalised size difference, compressed share, length, and their products."""
    text = text or b""
    bad, good = (len(compressor(d).compress(text)) for d in (model.bad, model.good))
    size = len(text) + 1
    difference, share, length = 10 * (bad - good) / size, good / size, np.log(size) - 7
    return difference, share, length, share * share, difference * length, length * length


def measured(batches, model: Model):
    for batch in batches:
        rows = np.array([measure(t, model) for t in batch.column(1).to_pylist()]).reshape(-1, 6)
        yield batch, rows


def learn(docs: DataFrame, labels: DataFrame, allowed: Column, sample_docs: int = SAMPLE_DOCS, dictionary_bytes: int = DICTIONARY_BYTES) -> Model:
    """Fit a model on ``labels.quality`` (0 or 1) of at most ``sample_docs`` documents that ``allowed`` admits.

    Half of them fill the dictionaries with a few passages each, the other
    half fit the curve. Only passages and sizes leave the executors.
    """
    sample = labelled_sample(docs, labels, "quality", allowed, sample_docs)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    starts = F.transform(F.sequence(F.lit(0), F.least(F.floor(F.length("text") / PASSAGE_CHARS), F.lit(15)).cast("int")),
                         lambda k: F.pmod(F.xxhash64("doc_id", k), F.greatest(F.length("text") - PASSAGE_CHARS + 1, F.lit(1))).cast("int"))
    passages = sample.where(half == 0).select("label", F.posexplode(starts).alias("turn", "at"), "doc_id", "text").select(
        "label", "turn", F.xxhash64("doc_id").alias("place"), F.substring("text", F.col("at") + 1, F.lit(PASSAGE_CHARS)).alias("passage"))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    # First one passage of every document, then a second one, as long as there is room.
    for label in texts:
        of_label = passages.where(F.col("label") == label).orderBy("turn", "place", "passage").limit(1 + 3 * dictionary_bytes // PASSAGE_CHARS)
        texts[label] = [r.passage.encode() for r in of_label.collect()]
    size = min(dictionary_bytes, *(sum(map(len, t)) for t in texts.values()))
    bad, good = (b"\n".join(texts[label])[:max(size, 8)].ljust(8) for label in (0, 1))
    model = Model(bad, good)

    def sizes(batches):
        for batch, rows in measured(batches, model):
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "sizes"])

    fitted = sample.where(half == 1).select("doc_id", F.col("text").cast("binary"), "label").mapInArrow(sizes, "label int, sizes array<double>").collect()
    x = np.array([r.sizes for r in fitted], float).reshape(-1, 6)
    y = np.array([r.label for r in fitted], float)
    order = np.lexsort((y, *x.T))                    # the same sums whatever order the rows came in
    return Model(bad, good, tuple(logistic(x[order], y[order]).tolist()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: the probability that each text is good; NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch, rows in measured(batches, shared.value):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(rows, np.array(shared.value.weights)))], names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a quarter of the documents is never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score(docs, learn(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
