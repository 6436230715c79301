"""Token counts of hand-made flat files, whatever the block size."""

from __future__ import annotations

import base64

import numpy as np
import pytest

from shelfscope.llm.token_files import byte_pairs, count_tokens, count_written, write_token_files


@pytest.mark.parametrize("width,block_bytes", [(2, 7), (2, 64), (4, 40), (4, 1 << 20)])
def test_counts_match_plain_scan(spark, tmp_path, width, block_bytes):
    rng = np.random.default_rng(width * block_bytes)
    want = set()
    for name, n in (("a", 900), ("b b", 1), ("c", 333), ("empty", 0), ("none", 50)):
        ids = rng.integers(0, 5 if name != "none" else 4, n).astype(f"<u{width}")
        ids[ids == 4] = 80                           # two bytes of one id must not pass for a separator
        (tmp_path / name).write_bytes(ids.tobytes() + b"\x01" * (name == "c"))
        start, docs = 0, 0
        for at in np.flatnonzero(ids == 80).tolist():
            want.add((name, docs, start, at - start))
            start, docs = at + 1, docs + 1
        if start < n:
            want.add((name, docs, start, n - start))
    got = count_tokens(spark, str(tmp_path), separator=80, width=width, block_bytes=block_bytes).collect()
    assert len(got) == len(want)
    assert {(r.path.rsplit("/", 1)[1].replace("%20", " "), r.document, r.start, r.tokens) for r in got} == want


def test_no_files(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), separator=0).count() == 0


def test_written_documents_get_their_own_counts(spark, tmp_path):
    rows = [(i if i % 50 else None, None if i % 7 == 0 else "x" * (i % 23)) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(9)
    written = write_token_files(docs, lambda text: [7] * len(text), str(tmp_path / "ids"), separator=9)
    (tmp_path / "ids" / "lost-attempt.ids").write_bytes(b"\x09\x00" * 5)
    count = lambda: count_written(spark, written, str(tmp_path / "ids"), separator=9)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")      # other splits than when the files were written
    try:
        got = sorted(map(tuple, count().collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert got == sorted(((i, len(t or "")) for i, t in rows), key=repr)
    (tmp_path / "ids" / written.first().file).write_bytes(b"")
    with pytest.raises(Exception, match="a document is missing"):
        count().collect()


def test_byte_pairs_follow_a_vocabulary_file(tmp_path):
    # A made-up vocabulary: all bytes, and two merges.
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"abab"]
    path = tmp_path / "tiny.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % k for k, t in enumerate(tokens)))
    assert byte_pairs(str(path)).encode_ordinary("ababa b") == [257, 97, 32, 98]
