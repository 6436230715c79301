"""Water-filling against a plain loop, and totals of the mix taken."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shelfscope.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target string"


def plain_fill(sizes, weights, budget, epochs):
    caps, clamped = {s: epochs * n for s, n in sizes.items()}, set()
    while True:
        rest = budget - sum(caps[s] for s in clamped)
        free = sum(weights[s] for s in sizes if s not in clamped)
        over = {s for s in sizes if s not in clamped and rest * weights[s] / free >= caps[s]} if free else set()
        if not over:
            return {s: caps[s] if s in clamped else rest * weights[s] / free for s in sizes}
        clamped |= over


def rows(seed, n):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = rng.choice([0, 1, 5, 40, 900]) if i != 7 else 20000
        source = rng.choice(["hot", "hot", "hot", "B", "a", "é", None, ""])
        out.append((i, None if i == 3 else "\n".join(["w"] * words), source, "x", "x"))
    return out


@pytest.mark.parametrize("seed,n", [(1, 600), (2, 40), (3, 9)])
def test_mix_meets_targets(spark, seed, n):
    data = rows(seed, n)
    got = {r.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(data, SCHEMA).repartition(7)).collect()}
    assert len(got) == n
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source, *_ in data:
        assert got[i].size == len((text or "").split())
        assert 0 <= got[i].taken <= 2 * got[i].size
        sizes[source] += got[i].size
        taken[source] += got[i].taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = plain_fill(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for i, _, source, *_ in data:
        assert got[i].source_size == sizes[source]
        assert got[i].target == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 0.5
    again = {r.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(data[::-1], SCHEMA).repartition(2)).collect()}
    assert again == got


def test_documents_are_repeated_and_cut(spark):
    docs = spark.createDataFrame(rows(5, 80), SCHEMA)
    mixed = mixing.mixed_documents(docs).collect()
    want = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect() if r.taken}
    words = defaultdict(int)
    for r in mixed:
        words[r.doc_id] += len(r.text.split())
    assert words == want
    assert {r.epoch for r in mixed} == {1, 2}


def test_empty_table_and_missing_weights(spark):
    docs = spark.createDataFrame(rows(6, 30), SCHEMA)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    weights = spark.createDataFrame([("hot", 1.0)], "source string, weight double")
    for r in mixing.mix_sources(docs, weights, budget_share=0.1).collect():
        assert r.target > 0 or not r.taken
