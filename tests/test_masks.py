"""Interval morphology against the dense sliding-window definitions."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscope.operators import masks
from tests.helpers import dense


def rows_of(df):
    return sorted((r.y, r.x_lo, r.x_hi) for r in df.collect())


def test_empty_mask_gives_no_rows(spark):
    empty = spark.createDataFrame([], "file_id long, height int, width int, y int, x_lo int, x_hi int")
    assert masks.product_mask(empty).count() == 0


def per_photo(df, shapes):
    got = {}
    rows = df.collect()
    for fid, m in shapes.items():
        got[fid] = np.zeros_like(m)
    for r in rows:
        got[r.file_id][r.y, r.x_lo:r.x_hi + 1] = True
    return got, rows


def assert_maximal(rows):
    by_row = {}
    for r in rows:
        by_row.setdefault((r.file_id, r.y), []).append((r.x_lo, r.x_hi))
    for spans in by_row.values():
        spans.sort()
        for (a0, b0), (a1, _) in zip(spans, spans[1:]):
            assert a1 > b0 + 1, "runs on a row must neither overlap nor touch"
