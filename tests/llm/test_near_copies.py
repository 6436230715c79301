"""SimHash grouping against plain comparisons of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from shelfscope.llm import near_copies as nc
from shelfscope.llm.common import components

SCHEMA = "doc_id long, text string, fp string, node string"


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = ["ka", "Lo", "mi", "né", "su", "ro"]
    texts = [None, "", "  \n", "one", "One", "two words", "TWO words", "É two", "a\x0bb\x1cc d"]
    for _ in range(60):
        base = [rng.choice(words) + rng.choice(words) for _ in range(rng.randint(1, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    texts += ["same text in many rows"] * 40
    rows = [(i, t, "extra", "extra") for i, t in enumerate(texts, start=100)]
    got = {r.doc_id: r for r in nc.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    fps = {i: plain_fingerprint(t) for i, t, *_ in rows}
    close = [(a, b) for a in fps for b in fps if a < b and bin(fps[a] ^ fps[b]).count("1") <= 2]
    want = groups(close, fps)
    assert len(got) == len(rows)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(set(fps.values()))


def test_planes_find_every_close_pair():
    rng = np.random.default_rng(3)
    for size, radius in ((2, 2), (65, 1), (300, 2), (300, 3)):
        values = rng.integers(0, 1 << 6, size, dtype=np.uint64) << np.uint64(29)
        bucket = np.sort(rng.integers(0, 4, size))
        a, b = nc.close_pairs(bucket, values, radius)
        want = {(i, j) for i in range(size) for j in range(i + 1, size)
                if bucket[i] == bucket[j] and bin(int(values[i] ^ values[j])).count("1") <= radius}
        assert set(zip(a.tolist(), b.tolist())) == want


def test_rows_without_an_id(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "a b c"), (None, "quite another text"), (5, None)]
    got = nc.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("4", "4"), ("5", "5"), ("None", "4"), ("None", "4"), ("None", "None")]


def test_empty_table(spark):
    assert nc.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5, i) for i in range(2000, 2300)]
    rows = chain + star + [(7, 7), (None, 3), (2299, 1)]
    got = {r.node: r.root for r in components(spark.createDataFrame(rows, "a long, b long")).collect()}
    want = groups(chain + star + [(2299, 1)], {n for r in chain + star + [(2299, 1)] for n in r})
    assert got == want
