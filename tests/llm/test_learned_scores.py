"""Held-out accuracy of the quality and toxicity scores, and their small parts."""

from __future__ import annotations

import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import quality_scores, toxicity


def held_out_share(spark, folder, scored, label, share):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    scored = scored.toPandas()
    assert len(scored) == docs
    assert scored.score.between(0, 1).all()
    both = scored[scored.held_out].merge(labels.toPandas(), on="doc_id")
    assert (both.predicted == both[label]).mean() >= share
    return both


def test_quality_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    both = held_out_share(spark, folder, quality_scores.document_quality(spark, folder), "quality", 0.96)
    assert both[both.quality == 0].predicted.mean() < 0.15


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    both = held_out_share(spark, folder, toxicity.document_toxicity(spark, folder), "toxic", 0.98)
    assert both[both.toxic == 1].predicted.mean() > 0.9


def test_folding_undoes_disguises():
    assert toxicity.folded("Мор0n,  PÂTHÉTIC!! $cum") == " mopon pathetic scum "
    assert toxicity.folded(None) == " "


def test_documents_with_common_words_all_count(spark):
    # Made-up labelled texts that differ in one or two words only.
    common = " ".join(f"common{chr(97 + i)}" for i in range(26))
    rows = [(i, f"{common} plain{i}", 0) for i in range(-900, 300)] + [(i, f"{common} nasty plain{i}", 1) for i in range(300, 697)]
    rows += [(i, f"{common} vile plain{i}", 1) for i in range(697, 700)] + [(i, f"{common} copied", 1) for i in range(700, 720)]
    weights = toxicity.learn_weights(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    learned = lambda word: any(f"{word} ".startswith(term) for term in weights)
    assert learned("nasty") and learned("vile")
    assert not learned("copied") and not learned("commona")


def test_short_words_and_exceptions_are_learned(spark):
    # Made-up labelled texts: "zud" is an insult, but "zud lake" is a place.
    rows = [(i, f"plain words {i} you zud of number {i}", 1) for i in range(40)]
    rows += [(i, f"plain words {i} by the zud lake {i}", 0) for i in range(40, 60)] + [(i, f"plain words {i} of number {i}", 0) for i in range(60, 600)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.learn_weights(sample)
    assert "zud " in weights and toxicity.learn_exceptions(sample, weights) == ["the zud", "zud lake"]


def test_exceptions_and_length():
    lexicon = toxicity.Lexicon((("trash", 3.0), ("idiot", 4.0)))
    clean, toxic, disguised = (toxicity.measure(t, lexicon) for t in ("the trash can is full", "you idiots are trash", "you 1d1ots are tr4sh"))
    assert clean == (0.0, 0.0)
    assert disguised == toxic > toxicity.measure("you idiots are trash" + " word" * 500, lexicon)


@pytest.mark.parametrize("module", [quality_scores, toxicity])
def test_odd_rows(spark, module):
    # Made-up labelled texts.
    rows = [(i, f"fine words number {i} here", 1, 0) for i in range(30)] + [(i, f"nasty ### junk ### nasty {i}", 0, 1) for i in range(30, 60)]
    rows += [(90, None, 1, 0), (91, "", 0, 0), (92, "fine " * 200000, None, None), (92, "fine", 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").withColumn("score", F.lit("x"))
    model = module.learn(table.select("doc_id", "text", "score"), table.drop("text"), F.lit(True))
    got = module.score(table, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert module.score(table.limit(0), model).count() == 0
    nothing = module.learn(table.limit(0), table.limit(0), F.lit(True))
    assert module.score(table, nothing).count() == len(rows)


def test_measure_equals_plain_search():
    # Made-up terms and phrases.
    lexicon = toxicity.Lexicon((("trash", 2.0), ("trashy ", 5.0), ("clown", 3.0)), ("trash can", "can trash", "clown fish"))
    rng = random.Random(6)
    for size in (1, 5, 30, 3000):
        text = " ".join(rng.choice(["trash", "can", "trashy", "clown", "fish", "fishes", "tr4sh", "word"]) for _ in range(size))
        words = toxicity.folded(text)
        harmless = [range(m.start(), m.start() + len(p) + 1) for p in lexicon.exceptions for m in re.finditer(f"(?= {p})", words)]
        total, shielded = 0.0, set().union(*harmless)
        for at in (m.start() for m in re.finditer(" (?=.)", words)):
            found = [w for term, w in lexicon.weights if words.startswith(term, at + 1)]
            total += max(found, default=0.0) if at not in shielded else 0.0
        assert toxicity.measure(text, lexicon) == pytest.approx((math.log1p(1000 * total / words.count(" ")), math.log1p(total)))
