"""QR markers from scanline hits, with stray texture in view."""

from __future__ import annotations

import pytest

from shelfscope.operators.qr import finder_markers


@pytest.mark.parametrize("rows", [(150,), (15, 22, 150), (22, 23, 24), (7, 8, 9, 40)])
def test_texture_does_not_merge_the_markers_of_a_code(spark, rows):
    u = 4.0
    marker = lambda x, top: [(1, y, float(x), u) for y in range(top, top + 12)]
    texture = [(1, y, float(x), u) for y in rows for x in range(20, 80, 3)]       # across both upper markers
    hits = marker(20, 10) + marker(76, 10) + marker(20, 66) + texture
    found = finder_markers(spark.createDataFrame(hits, "file_id long, y int, cx double, u double"))
    assert sorted((round(r.cx), r.y_top > 50) for r in found.collect()) == [(20, False), (20, True), (76, False)]
