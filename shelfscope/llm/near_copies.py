"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so small edits flip few bits. Documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked
documents form one group.

Equal fingerprints are folded first. For the others, the 64 bits are cut into
``radius + 2`` bands: two fingerprints within the radius agree on at least two
whole bands, so each is dealt once per pair of bands to the bucket of those
bands' bits, and only buckets are searched. Inside a task the buckets lie in
one sorted array that is stored as bit planes, 64 fingerprints to a machine
word. Comparing every fingerprint with the one ``d`` places further on is then
an exclusive-or per plane; carry-save counters add up the differences of 64
pairs at a time, and words in which every pair exceeds the radius are dropped
before the remaining planes are read.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import components, read_table
from shelfscope.session import materialize

HASH_SEED = 42
HASHES_PER_STEP = 1 << 16
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased and words are runs of non-space characters (ASCII
    white space). Shingles are ``shingle`` consecutive words joined by a
    space, repeats included; a shorter text is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), HASHES_PER_STEP):
        part = shingles[at:at + HASHES_PER_STEP]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every document, ``fp`` being the fingerprint as a signed long."""
    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def to_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of uint64 values: row b holds bit b of all values, 64 to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").copy("C").view(np.uint64)


def shifted(words: np.ndarray, by: int, at: np.ndarray) -> np.ndarray:
    """The words ``at`` of a bit plane whose bits have moved ``by`` places down (zeros follow the end)."""
    whole, part = divmod(by, 64)
    padded = np.concatenate([words, np.zeros(whole + 2, np.uint64)])
    low = padded[at + whole]
    if not part:
        return low
    return (low >> np.uint64(part)) | (padded[at + whole + 1] << np.uint64(64 - part))


def within(planes: np.ndarray, by: int, alike: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs (i, i + ``by``) differ in at most ``radius`` bits, as words and their places.

    ``alike`` marks the pairs worth comparing. ``counters[k]`` holds, for 64
    pairs at once, whether more than ``k`` differing bits have been seen.
    """
    at = np.flatnonzero(alike)
    live = alike[at]
    counters = [np.zeros(len(at), np.uint64) for _ in range(radius + 1)]
    for n, plane in enumerate(planes):
        carry = plane[at] ^ shifted(plane, by, at)
        for k in range(radius + 1):
            counters[k], carry = counters[k] | carry, counters[k] & carry
        if n % 8 == 7:
            keep = (live & ~counters[radius]) != 0
            if not keep.all():
                at, live = at[keep], live[keep]
                counters = [c[keep] for c in counters]
            if not len(at):
                break
    return at, live & ~counters[radius]


def close_pairs(bucket: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j), i < j, in one bucket and within the radius; ``bucket`` is sorted."""
    n, left, right = len(values), [], []
    planes = to_planes(values)
    followers = np.searchsorted(bucket, bucket, side="right") - np.arange(n) - 1    # later members of the same bucket
    for by in range(1, int(followers.max(initial=0)) + 1):
        mask = np.zeros(planes.shape[1] * 64, bool)
        mask[:n] = followers >= by
        at, hits = within(planes, by, np.packbits(mask, bitorder="little").view(np.uint64), radius)
        if hits.any():
            bits = np.unpackbits(hits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
            found = (at[:, None] * 64 + np.arange(64))[bits]
            left.append(found)
            right.append(found + by)
    empty = np.zeros(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (empty, empty)


def spanning_links(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as many at most as there are nodes, joining the same groups."""
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def links(points: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all ``(node, fp)`` rows within ``radius`` bits of each other.

    ``fp`` must be distinct. The rows returned span the groups; they aren't
    all pairs. A bucket's members pass through one task as 16 bytes each.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [F.struct(F.lit(i).alias("bands"), F.col("fp").bitwiseAND(F.lit(signed(masks[a] | masks[b]))).alias("bits"))
            for i, (a, b) in enumerate(combinations(range(radius + 2), 2))]
    dealt = points.select("node", "fp", F.explode(F.array(*keys)).alias("key")).select("key.bands", "key.bits", "node", "fp")

    def search(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            bands, bits = held.column(0).to_numpy(), held.column(1).to_numpy()
            other = np.flatnonzero((bands != bands[-1]) | (bits != bits[-1])) if len(bits) else []
            if len(other):
                whole = int(other[-1]) + 1           # the last bucket may go on in the next batch
                yield from joined(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield from joined(held)

    def joined(rows):
        bands, bits, nodes, fps = (c.to_numpy() for c in rows.columns)
        bucket = np.cumsum(np.concatenate([[0], (bands[1:] != bands[:-1]) | (bits[1:] != bits[:-1])]))
        shared = np.bincount(bucket)[bucket] > 1
        if not shared.any():
            return
        nodes, fps, bucket = nodes[shared], fps[shared], bucket[shared]
        a, b = spanning_links(nodes, *close_pairs(bucket, fps.view(np.uint64), radius))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (dealt.repartition("bands", "bits").sortWithinPartitions("bands", "bits")
            .mapInArrow(search, "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document's group of near copies.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the
    smallest ``doc_id`` that a document reaches over links, itself included.
    NULL and wordless texts have fingerprint zero and are linked like any
    other. Rows without an id link nothing and get the group of their equals, if any. Extra columns are ignored; an empty table gives no rows.
    """
    found = materialize(fingerprints(docs, shingle))
    points = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("node")))
    groups = components(links(points.where("node is not null"), radius))
    rooted = points.join(groups, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return found.join(rooted, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group every document with its near copies: 3-word shingles, at most 2 differing bits."""
    return near_copies(read_table(spark, folder, "documents"), shingle=3, radius=2)
