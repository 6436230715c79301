"""Documents and their lengths in flat token files that have no index.

Such a file is nothing but token ids of two or four bytes, with an
end-of-document id after each document. Every task scans some blocks, comparing
all ids of a block with the separator at once. A document whose separator isn't the
first of its block starts right after the one before it. For the first, the start
lies in an earlier block: a running maximum over the blocks' last separators, one
small row per block, gives it, and a running sum of their counts gives each
document its number in the file.

`write_token_files` makes such files and notes, in the same pass, which document went where.
"""

from __future__ import annotations

import base64
import functools
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.common import small_side
from shelfscope.llm.files import BLOCK_BYTES, create_file, file_blocks, open_file
from shelfscope.session import materialize, ship_package

# How the text is cut before byte pairs are merged: contractions, words, numbers, signs and spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def byte_pairs(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose merges a vocabulary file lists, one base64 token and its rank per line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def separators(blocks: DataFrame, separator: int, width: int, block_bytes: int) -> DataFrame:
    """``(path, block, place, previous, end)``: each separator's offset in tokens and that of the one before it in its block."""
    def scan(batches):
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as file:
                    file.seek(start)
                    data = file.read(min(block_bytes, size - start))
                ids = np.frombuffer(data, np.dtype(f"<u{width}"), len(data) // width)
                ends = np.flatnonzero(ids == separator) + start // width
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n, pa.string()), pa.array(np.full(n, start)), pa.array(np.arange(n)),
                     pa.array(np.concatenate([ends[:1], ends[:-1]]), mask=np.arange(n) == 0), pa.array(ends)],
                    names=["path", "block", "place", "previous", "end"])
    return blocks.mapInArrow(scan, "path string, block long, place long, previous long, end long")


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(path, document, start, tokens)`` of every document in the token files of ``folder``.

    ``document`` numbers a file's documents from 0 and ``start`` is an offset in
    tokens. Ids are little-endian and ``width`` bytes wide. Separators aren't
    counted; two in a row enclose an empty document. Tokens after a file's last
    separator form a last document. Bytes that don't fill an id are ignored.
    """
    ship_package(spark)
    block_bytes -= block_bytes % width
    blocks = file_blocks(spark, folder, block_bytes)
    found = materialize(separators(blocks, separator, width, block_bytes))
    by_block = found.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(by_block.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                                         F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last_before")))
    start = F.coalesce("previous", "last_before") + 1
    whole = found.join(small_side(before), ["path", "block"]).select(
        "path", (F.col("n_before") + F.col("place")).alias("document"), start.alias("start"), (F.col("end") - start).alias("tokens"))
    ends = by_block.groupBy("path").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    rest = F.coalesce("last", F.lit(-1)) + 1
    tails = blocks.where("start = 0").select("path", F.floor(F.col("size") / width).alias("ids")).join(ends, "path", "left").select(
        "path", F.coalesce("n", F.lit(0)).alias("document"), rest.alias("start"), (F.col("ids") - rest).alias("tokens"))
    return whole.unionByName(tails.where("tokens > 0"))


def write_token_files(docs: DataFrame, encode: Callable[[str], list[int]], folder: str, separator: int, width: int = 2) -> DataFrame:
    """Write the token ids of all texts to flat files of ``folder``; returns ``(doc_id, file, document)``.

    ``file`` is a file's name and ``document`` a document's number in it. NULL
    texts have no tokens. Each attempt of a task writes a file of its own, so files
    of attempts that failed or came second may lie in the folder; no returned row names them.
    """
    def run(batches):
        name, place = f"{uuid.uuid4().hex}.ids", 0
        end = separator.to_bytes(width, "little")
        with create_file(f"{folder}/{name}") as file:
            for batch in batches:
                for text in batch.column(1).to_pylist():
                    file.write(np.array(encode(text or ""), f"<u{width}").tobytes() + end)
                places = np.arange(place, place := place + batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([name] * len(places), pa.string()), pa.array(places)],
                                                 names=["doc_id", "file", "document"])

    return materialize(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, file string, document long"))


def count_written(spark: SparkSession, written: DataFrame, folder: str, separator: int, width: int = 2) -> DataFrame:
    """``(doc_id, tokens)`` of every document that `write_token_files` returned, counted in its files.

    Fails if a file doesn't hold a document that was written to it.
    """
    counts = count_tokens(spark, folder, separator, width).select(F.regexp_extract("path", "[^/]*$", 0).alias("file"), "document", "tokens")
    missing = F.raise_error(F.concat(F.lit("a document is missing in "), "file")).cast("long")
    return written.join(counts, ["file", "document"], "left").select("doc_id", F.coalesce("tokens", missing).alias("tokens"))
