"""Cross-parsing against a plain longest-match parse, and accuracy on held-out documents."""

from __future__ import annotations

import os
import random
import signal

import numpy as np

from shelfscope.llm import languages as lg


def plain_phrases(text, sample):
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_are_longest_matches():
    rng = random.Random(1)
    samples = {"x": "".join(rng.choice("abac d") for _ in range(400)), "y": "".join(rng.choice("eefa b") for _ in range(300))}
    parser = lg.Parser(samples)
    texts = ["".join(rng.choice("abcdefz ") for _ in range(rng.randint(1, lg.BLOCK))).strip() or "a" for _ in range(40)]
    got = parser.phrases([lg.letters(t) for t in texts])
    as_text = lambda t: "".join(chr(c or 32) for c in lg.letters(t).tolist())
    for row, text in zip(got, texts):
        assert list(row) == [plain_phrases(as_text(text), as_text(samples[k])) for k in parser.languages]


def test_letters_fold_case_and_gaps():
    assert lg.letters("É!! 12 a").tolist() == [ord("é"), 0, ord("a")]
    assert not lg.letters("12 --").any()
    assert not len(lg.letters(""))


def test_large_alphabets_stay_small():
    rng = np.random.default_rng(2)
    samples = {f"l{k}": "".join(map(chr, rng.integers(0x4E00 + 700 * k, 0x4E00 + 700 * k + 3000, 25_000).tolist())) for k in range(3)}
    samples["latin"] = "".join(rng.choice(list("abcdefgh "), 25_000))
    parser = lg.Parser(samples)
    assert sum(part.nbytes for table in parser.tables for part in table) < 4 * 10_000_000
    assert parser.predict([samples["l2"][500:560], "abc " * 9])[0] == ["l2", "latin"]


def test_samples_of_any_length_get_a_table():
    def late(*_):
        raise TimeoutError("a state found no place for its transitions")

    before = signal.signal(signal.SIGALRM, late)
    signal.alarm(60)
    try:
        for length in range(150, 450):
            rng = random.Random(length)              # invented words, half of their characters gaps
            sample = np.array([rng.choice([0] * 5 + list(range(1, 8))) for _ in range(length)])
            table = lg.automaton(sample, 8)
            assert lg.Parser.parse(None, table, sample[:, None].astype(np.int32)).tolist() == [1]
    finally:
        signal.alarm(0)
        signal.signal(signal.SIGALRM, before)


def test_odd_rows(spark):
    samples = {"aa": "kala kana kala", "bb": "moro toro moro"}
    rows = [(1, None, 0.5), (2, "", 1.0), (3, "\u2764\ufe0f 123 !!", None), (4, "kala kana", 2.0), (5, "MORO toro " * 5000, None), (5, "moro", 3.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = sorted((r.doc_id, r.lang_pred, round(r.score, 3)) for r in lg.identify(docs, samples).collect())
    assert [g[:2] for g in got] == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (5, "bb"), (5, "bb")]
    assert all(0 <= s <= 1 for *_, s in got)
    assert lg.identify(docs.limit(0), samples).count() == 0
    assert {r.lang_pred for r in lg.identify(docs, {}).collect()} == {"und"}


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id").lang
    got = lg.document_languages(spark, folder).toPandas()
    assert len(got) == len(truth)
    held = got[got.held_out]
    assert 0.1 < got.held_out.mean() < 0.3
    assert np.mean(held.lang_pred.values == truth[held.doc_id].values) >= 0.97
