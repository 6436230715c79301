"""Border tracing, polygon areas and blob labels on hand-built masks."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscope.operators import contours
from tests.helpers import shoelace


def block(h, w, x=3, y=3, height=20, width=24):
    m = np.zeros((height, width), dtype=bool)
    m[y:y + h, x:x + w] = True
    return m


def test_area_ignores_start_direction_and_shift(spark):
    from shelfscope.sources.tables import POLY
    rng = np.random.default_rng(11)
    rows = []
    for pid in range(60):
        n = int(rng.integers(1, 12))
        pts = [(int(x), int(y)) for x, y in rng.integers(-50, 50, size=(n, 2))]
        k = int(rng.integers(0, n))
        dx, dy = (int(v) for v in rng.integers(-1000, 1000, size=2))
        variants = [pts, pts[k:] + pts[:k], pts[::-1], [(x + dx, y + dy) for x, y in pts]]
        for v, poly in enumerate(variants):
            rows.append((pid, v, [{"x": x, "y": y} for x, y in poly]))
    df = spark.createDataFrame(rows, f"file_id long, contour_id int, points {POLY.simpleString()}")
    got = {}
    for r in contours.contour_area(df).collect():
        got.setdefault(r.file_id, {})[r.contour_id] = r.area
    for pid, areas in got.items():
        assert len(set(areas.values())) == 1, pid
    for pid, v, pts in rows:
        if v == 0:
            assert got[pid][0] == shoelace([(p["x"], p["y"]) for p in pts])
