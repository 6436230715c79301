"""Blobs and border areas against plain morphology and followed borders."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from shelfscope.functions.blobs import border_areas, product_blobs, spread
from tests.helpers import dilate_dense, erode_dense


def rings(size: int) -> np.ndarray:
    y, x = np.indices((size, size))
    return np.minimum.reduce([y, x, size - 1 - y, size - 1 - x]) % 2 == 0


def test_blobs_equal_plain_morphology():
    rng = np.random.default_rng(4)
    for _ in range(40):
        frame = np.zeros((50, 70), dtype=bool)
        y0, x0 = (int(v) for v in rng.integers(0, 40, 2))
        h, w = int(rng.integers(1, 51 - y0)), int(rng.integers(1, 71 - x0))
        frame[y0:y0 + h, x0:x0 + w] = rng.random((h, w)) < rng.choice([0.02, 0.2])
        want = erode_dense(dilate_dense(frame))
        for _ in range(3):
            want = dilate_dense(want)
        got = product_blobs(frame[y0:y0 + h, x0:x0 + w], y0, x0, 50, 70)
        assert got.sum() == want.sum() and border_areas(got) == border_areas(want)


def test_spreading_a_mask_needs_no_wide_copies():
    rng = np.random.default_rng(8)
    for shape in [(1, 1), (1, 30), (30, 1), (25, 31)]:
        mask = rng.random(shape) < 0.1
        for axis, before, after in [(0, 3, 1), (1, 6, 9), (1, 0, 2), (0, 40, 0)]:
            reach = lambda i: slice(max(0, i - after), i + before + 1)
            rows = np.moveaxis(mask, axis, 0)
            expected = np.stack([rows[reach(i)].any(axis=0) for i in range(len(rows))])
            assert np.array_equal(np.moveaxis(spread(mask, before, after, axis), axis, 0), expected)
    mask = np.zeros((1000, 1000), dtype=bool)
    tracemalloc.start()
    spread(mask, 6, 9, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * mask.nbytes
