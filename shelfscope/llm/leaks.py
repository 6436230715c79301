"""Benchmark passages inside documents, found by greedy string tiling.

Documents and benchmark items that share a run of ``min_match`` words are
paired first. Each pair is then tiled: the longest run of words that both
still have unmarked is marked in both, then the next longest, down to
``min_match`` words. What share of the item the tiles cover doesn't depend on
their order, so a passage whose sentences were rearranged is caught like a
plain copy, while a few common phrases stay below ``min_coverage``.

Runs are compared by rolling Karp-Rabin hashes: one prefix sum per text gives
the hash of every run of a given length, and halving the range of lengths
finds the longest run shared.

The benchmark may be of any size. What goes to every task is a bit set of fixed
size that says which runs it may hold. One pass over the texts keeps the words
in such runs; Spark joins these few runs with those of the items, and only
pairs that share enough of them are tiled.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfscope.llm.common import code_points, lower_case_points, read_table, small_side
from shelfscope.session import materialize

# Characters hashed at a time.
PIECE = 1 << 20
SIEVE_BITS = 26                       # 8 MB, whatever the benchmark's size
GAP = np.uint64(0)
# Scripts written without spaces, of which every character counts as a word: Thai, Lao, Burmese, Khmer, kana, Han.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
LEAK = "struct<item_id:long,coverage:double,tiled_words:int,item_words:int,tiles:array<struct<item_at:int,doc_at:int,words:int>>>"

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=8)
def power_table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2**64."""
    return power_table(int(base), 1 << max(12, n.bit_length()))[:n + 1]


def hash_words(text: str | None) -> np.ndarray:
    """A 64-bit hash per word of the text: runs of letters, marks and digits, in lower case, or one unspaced character."""
    points = lower_case_points("LMN")[code_points(text or "")]
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(points):
        part = points[at:at + PIECE]
        if len(part) == PIECE:                       # end a piece between words, wherever the next gap is
            gap = np.flatnonzero(part == 0)
            part = part[:gap[-1] + 1] if len(gap) else points[at:at + PIECE + int(np.argmin(np.append(points[at + PIECE:], 0) != 0))]
        letter, alone = part != 0, np.zeros(len(part), bool)
        if part.max(initial=0) >= UNSPACED[0][0]:
            for low, high in UNSPACED:
                alone |= (part >= low) & (part <= high)
        joined = letter[1:] & letter[:-1] & ~alone[1:] & ~alone[:-1]
        starts = np.flatnonzero(letter & ~np.concatenate([[False], joined]))
        ends = np.flatnonzero(letter & ~np.concatenate([joined, [False]])) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(BASE, len(part))[:-1], dtype=np.uint64)])
        hashes = (sums[ends] - sums[starts]) * powers(INVERSE, len(part))[starts] * MIX
        found.append(hashes ^ (hashes >> np.uint64(31)))
        at += len(part)
    return np.concatenate(found)


class Runs:
    """Karp-Rabin hashes of every run of equal length in a sequence of word hashes."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words))[:-1], dtype=np.uint64)])
        self.scale = powers(INVERSE, len(words))

    def of(self, size: int) -> np.ndarray:
        """Hashes of the runs that start at 0, 1, ..."""
        starts = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:starts]) * self.scale[:starts]


def free_starts(marked: np.ndarray, size: int) -> np.ndarray:
    """Whether the run of ``size`` words from each place holds no marked word."""
    used = np.concatenate([[0], np.cumsum(marked)])
    return used[size:] == used[:max(0, len(used) - size)]


def tile(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in doc, words), longest tiles first.

    Of equally long matches, those first in the item and then first in the
    document are marked first.
    """
    item_runs, doc_runs = Runs(item), Runs(doc)
    item_used, doc_used = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    tiles: list[tuple[int, int, int]] = []

    def matches(size: int):
        """Unmarked item places whose run also stands unmarked in the document, with both sides' hashes."""
        mine, theirs = item_runs.of(size), doc_runs.of(size)
        at, there = np.flatnonzero(free_starts(item_used, size)), np.flatnonzero(free_starts(doc_used, size))
        at = at[np.isin(mine[at], theirs[there])]
        return at, mine, there, theirs

    longest = min(len(item), len(doc))
    while longest >= min_match:
        low, high = min_match - 1, longest           # a run of `low` words is shared (or none is needed)
        while low < high:
            size = (low + high + 1) // 2
            if len(matches(size)[0]):
                low = size
            else:
                high = size - 1
        if low < min_match:
            break
        at, mine, there, theirs = matches(low)
        places: dict[int, list[int]] = {}
        wanted = set(mine[at].tolist())
        for place, hashed in zip(there[::-1].tolist(), theirs[there[::-1]].tolist()):
            if hashed in wanted:
                places.setdefault(hashed, []).append(place)
        for i in at.tolist():
            if item_used[i:i + low].any():
                continue
            options = places[int(mine[i])]
            while options:
                j = options.pop()
                if not doc_used[j:j + low].any() and (item[i:i + low] == doc[j:j + low]).all():
                    item_used[i:i + low] = doc_used[j:j + low] = True
                    tiles.append((i, j, low))
                    break
        longest = low - 1
    return tiles


def seeds_of(words: np.ndarray, run: int) -> np.ndarray:
    """Hashes of the runs of ``run`` words from each place, told apart from those of other lengths."""
    return Runs(words).of(run) * np.uint64(2 * run + 1)


def longs(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of 64-bit hashes, as signed longs."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)))


def hashed_items(items: DataFrame, min_match: int, short_match: int) -> DataFrame:
    """``(item, item_id, words, run, seeds)`` of every different item: its word hashes and those of its runs of ``run`` words."""
    def run(batches):
        for batch in batches:
            words = [hash_words(t) for t in batch.column("text").to_pylist()]
            runs = [min(min_match, len(w)) for w in words]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), longs(words), pa.array(runs, pa.int32()),
                                              longs([seeds_of(w, n) for w, n in zip(words, runs)])], names=["item_id", "words", "run", "seeds"])

    rows = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    hashed = rows.mapInArrow(run, "item_id long, words array<long>, run int, seeds array<long>").where(F.col("run") >= min(short_match, min_match))
    return materialize(hashed.withColumn("item", F.monotonically_increasing_id()))


def sieve_of(seeds: DataFrame) -> np.ndarray:
    """A bit set of the highest bits of all hashes in ``seed``, packed into bytes. At most 2048 pieces of 4 KB come to the driver."""
    place = F.shiftrightunsigned("seed", 64 - SIEVE_BITS) + 1
    pieces = seeds.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    sieve = np.zeros((1 << SIEVE_BITS - 15, 4096), np.uint8)
    for row in pieces.collect():
        sieve[row.piece - 1] = np.frombuffer(row.bits, np.uint8)
    return sieve.ravel()


def shared_words(docs: DataFrame, sieve: np.ndarray, runs: list[int]) -> DataFrame:
    """``(key, words, places, seeds)`` of each different text with runs that the sieve lets through.

    ``words`` are the hashes of the words in such runs, with a gap where others
    stood between them, ``places`` where they stand in the text. ``key`` is the text's MD5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sieve)

    def run(batches):
        bits = shared.value
        for batch in batches:
            keys, kept_words, kept_places, kept_seeds = [], [], [], []
            for key, text in zip(batch.column("key"), batch.column("text")):
                doc = hash_words(text.as_py())
                inside, seeds = np.zeros(len(doc) + 1, bool), []
                for n in runs:
                    hashes = seeds_of(doc, n)
                    place = hashes >> np.uint64(64 - SIEVE_BITS)
                    at = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    seeds.append(np.unique(hashes[at]))
                    for step in range(n):
                        inside[at + step] = True
                if inside.any():
                    places = np.flatnonzero(inside | np.concatenate([[False], inside[:-1]]))
                    keys.append(key.as_py())
                    kept_words.append(np.where(inside[places], np.append(doc, GAP)[places], GAP))
                    kept_places.append(places.astype(np.uint64))
                    kept_seeds.append(np.concatenate(seeds))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), longs(kept_words), longs(kept_places), longs(kept_seeds)],
                                                 names=["key", "words", "places", "seeds"])

    texts = docs.where("text IS NOT NULL").select(text_key().alias("key"), "text")
    found = texts.mapInArrow(run, "key binary, words array<long>, places array<long>, seeds array<long>")
    return materialize(found.dropDuplicates(["key"]))


def text_key():
    return F.unhex(F.md5("text"))


def text_leaks(docs: DataFrame, items: DataFrame, min_match: int, min_coverage: float, short_match: int) -> DataFrame:
    """``(key, leaks)``: the items found in each different text that holds any, by the text's MD5."""
    table = hashed_items(items, min_match, short_match)
    seeds = materialize(table.select("item", "run", F.size("words").alias("size"), F.explode("seeds").alias("seed")))
    runs = sorted(r.run for r in table.select("run").distinct().collect())
    parts = shared_words(docs, sieve_of(seeds), runs)
    # Each shared run lets a tile cover `run` words at most, so pairs with too few of them are out.
    met = (parts.select("key", F.explode("seeds").alias("seed")).join(small_side(seeds), "seed")
           .groupBy("key", "item", "run", "size").agg(F.count(F.lit(1)).alias("hits"))
           .where(F.col("hits") * F.col("run") >= min_coverage * F.col("size")).select("key", "item"))

    def run(batches):
        for batch in batches:
            keys, found = [], []
            for row in batch.to_pylist():
                item, doc = (np.array(row[name], np.int64).view(np.uint64) for name in ("item_words", "words"))
                tiles = sorted(tile(item, doc, row["run"]))
                tiled = sum(t[2] for t in tiles)
                if tiled and tiled >= min_coverage * len(item):
                    keys.append(row["key"])
                    found.append({"item_id": row["item_id"], "coverage": tiled / len(item), "tiled_words": tiled, "item_words": len(item),
                                  "tiles": [{"item_at": i, "doc_at": row["places"][j], "words": n} for i, j, n in tiles]})
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, leak)], names=["key", "leak"])

    leak = to_arrow_type(DataType.fromDDL(LEAK))
    pairs = met.join(parts.drop("seeds"), "key").join(table.select("item", "item_id", "run", F.col("words").alias("item_words")), "item")
    return materialize(pairs.drop("item").mapInArrow(run, f"key binary, leak {LEAK}")
                       .groupBy("key").agg(F.array_sort(F.collect_list("leak")).alias("leaks")))


def mark_leaks(docs: DataFrame, items: DataFrame, min_match: int = 5, min_coverage: float = 0.6, short_match: int = 3) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each text holds at least ``min_coverage`` of.

    Words are runs of letters, marks and digits, in lower case; in scripts
    without spaces every character is one. ``coverage`` is the share of the item's words under tiles of
    ``min_match`` words or more; ``tiles`` lists them with word offsets.
    Items shorter than that count if they stand in the text whole; those under ``short_match`` words
    are too common to tell anything and match nothing. Texts that are NULL or without a match
    get an empty list. Repeated rows are each marked; repeated item ids with different
    texts are matched text by text. A column named ``leaks`` is replaced.
    """
    found = small_side(text_leaks(docs, items, min_match, min_coverage, short_match).withColumnsRenamed({"key": "_text_key", "leaks": "_found"}))
    columns = [c for c in docs.columns if c != "leaks"]
    met = docs.drop("leaks").withColumn("_text_key", text_key()).join(found, "_text_key", "left")
    return met.select(*columns, F.coalesce("_found", F.expr(f"CAST(array() AS array<{LEAK}>)")).alias("leaks"))


def find_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """One row per document and benchmark item found in it, with the columns of ``mark_leaks``' leaks."""
    marked = mark_leaks(docs.select("doc_id", "text"), items, **options)
    return marked.select("doc_id", F.inline("leaks"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds 60% or more of a benchmark item, in runs of at least five words."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
