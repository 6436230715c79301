"""Text counts against plain Python, and the learned rules on labelled documents."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from shelfscope.llm import quality_rules as qr
from shelfscope.llm.common import fold


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_python(spark):
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a b c d e f g", "x " * 8, "x " * 9, "x " * 5000, "é𝒳 # |\x0b\x85 ok"]
    for _ in range(150):
        words = [rng.choice("abcdé") for _ in range(rng.randint(1, 60))]
        texts.append("".join(w + rng.choice(" \n  \t#") for w in words * rng.randint(1, 2)))
    for _ in range(60):
        block = " ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(6, 20)))
        texts.append(f"start {block} middle of it all\n{block} then {block} end")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in qr.text_counts(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain_counts(text), repr(text)[:200]
    assert qr.text_counts(docs.limit(0)).count() == 0


def test_learns_a_planted_rule(spark):
    rng = random.Random(12)
    rows = []
    for i in range(3000):
        a, b = rng.random(), rng.random()
        rows.append((i % 3 > 0, (a > 0.7 and b <= 0.4), a, b))
    examples = spark.createDataFrame(rows, "grow boolean, bad boolean, a double, b double")
    rules = qr.learn_rules(examples, ["a", "b"])
    caught = examples.withColumn("hit", qr.covers(rules).isNotNull()).groupBy("bad", "hit").count().collect()
    wrong = sum(r["count"] for r in caught if r.bad != r.hit)
    assert {t.feature for t in rules[0]} == {"a", "b"}
    assert wrong < 0.02 * len(rows)
    assert qr.learn_rules(examples.limit(0), ["a", "b"]) == []
    assert qr.learn_rules(examples.where("NOT bad"), ["a", "b"]) == []


def test_rules_hold_on_documents_they_were_not_learned_from(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rated = labels.join(docs, "doc_id", "left_semi").withColumn("unseen", fold(F.col("doc_id"), 4) == 0)
    judged = qr.judge(qr.text_counts(docs), rated.where("NOT unseen")).join(rated.where("unseen"), "doc_id")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[0] < 0.15 and shares[1] > 0.97


def test_keeps_good_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = qr.document_quality_rules(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rated = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert not rated.where("base_failed AND kept").count()
    bad = rated.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    good = rated.where("quality = 1 AND NOT base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert bad < 0.1
    assert good > 0.99
