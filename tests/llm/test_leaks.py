"""Greedy string tiling against a plain search, and planted passages."""

from __future__ import annotations

import random

import numpy as np

from shelfscope.llm import leaks
from shelfscope.llm.common import small_side


def plain_tiles(item, doc, min_match):
    """Longest unmarked common run first, by trying every pair of places."""
    used_i, used_d, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                       and i + n not in used_i and j + n not in used_d):
                    n += 1
                if n > best[2]:
                    best = (i, j, n)
        if best[2] < min_match:
            return tiles
        tiles.append(best)
        used_i |= set(range(best[0], best[0] + best[2]))
        used_d |= set(range(best[1], best[1] + best[2]))


def test_tiles_match_plain_search():
    rng = random.Random(2)
    for n in range(60):
        item = np.array([rng.randint(1, 3) for _ in range(rng.randint(0, 25))], np.uint64)
        doc = np.array([rng.randint(1, 3) for _ in range(rng.randint(0, 40))], np.uint64)
        assert leaks.tile(item, doc, 3) == plain_tiles(item.tolist(), doc.tolist(), 3), n


def words(rng, n):
    return [f"w{rng.randint(0, 10 ** 6)}" for _ in range(n)]


def test_finds_copies_and_reordered_passages(spark, monkeypatch):
    rng = random.Random(4)
    items = [words(rng, 40) for _ in range(30)]
    for item in items[1:]:
        item[:6] = items[0][:6]                     # a phrase that every item shares
    text = lambda *parts: " ".join(w for p in parts for w in p)
    docs = [(1, text(words(rng, 300), items[3], words(rng, 9))),
            (2, text(items[4][20:], words(rng, 50), items[4][:20]).upper().replace(" ", ",\n")),
            (3, text(words(rng, 100), items[0][:6], words(rng, 100))),
            (4, text(items[5][:15], words(rng, 10))), (5, None), (6, ""), (7, text(words(rng, 30000), items[7])),
            (1, text(items[3])), (8, text(items[0][:6] * 4000))]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, leaks string")
    table = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (None, "a b c d e f"), (90, None), (91, "w1 w2"), (92, "")],
                                  "item_id long, text string")
    for most in (200_000, 0):                       # the same whether the items' runs are few enough to be broadcast or not
        monkeypatch.setattr(leaks, "small_side", lambda rows: small_side(rows, most))
        got = leaks.find_leaks(docs, table).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(1, 3, 1.0), (1, 3, 1.0), (2, 4, 1.0), (7, 7, 1.0)]
    assert [t.words for r in got if r.doc_id == 2 for t in r.tiles] == [20, 20]
    assert leaks.find_leaks(docs.limit(0), table).count() == 0
    assert leaks.find_leaks(docs, table.limit(0)).count() == 0
    assert leaks.mark_leaks(docs, table).count() == docs.count()


def test_short_items_and_unspaced_scripts(spark):
    items = [(1, "what is it"), (2, "is it"), (3, "猫はどこで寝ていますか"), (4, "犬と猫")]
    docs = [(1, "Tell me: what IS it?"), (2, "what it is"), (3, "問題。猫はどこで寝ていますか。答え"), (4, "犬は寝ています"), (5, "私の犬と猫")]
    got = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 1), (3, 3), (5, 4)]
    assert len(leaks.hash_words("ab 猫と犬c d")) == 6
