"""Edge settings, sideways photos and a caller's QR results in the audit."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscope.operators import vacancy
from shelfscope.plans import audit, photo_jobs, reviews
from shelfscope.sources import tables
from tests.helpers import bars, files_df, frame


def test_edge_settings(spark, sf01):
    rows = {(r.contrast, r.low, r.high): r for r in reviews.edge_settings_search(spark, sf01).collect()}
    assert len(rows) == 12 and len({r.n for r in rows.values()}) == 1
    for (contrast, low, high), r in rows.items():
        assert r.edge_pixels <= rows[contrast, 25, high].edge_pixels
        assert r.edge_pixels <= rows[contrast, low, 128].edge_pixels
    known = reviews.vacancy_error_vs_reviews(spark, sf01).collect()
    default = rows["range", 50, 255]
    assert default.n == sum(r.n for r in known) > 0
    assert default.mae == pytest.approx(sum(r.n * r.mae for r in known) / default.n)


def test_sideways_photos(spark, tmp_path):
    shelf = bars([20, 80, 140, 200])
    files = files_df(spark, {1: shelf, 2: np.rot90(shelf), 3: frame(), 4: (-1, -1, -1, b"")})
    files.write.parquet(tables.table_path(str(tmp_path), "photo_files"))
    rows = {(r.file_id, r.turn): r for r in photo_jobs.audit_sideways_photos(spark, str(tmp_path)).collect()}
    assert set(rows) == {(2, 90), (2, 270)}
    upright = audit.audit_files(files).where("file_id = 1").first()
    assert rows[2, 90][2:] == upright[3:]      # turned clockwise, it is the upright photo again


def test_callers_qr_results(spark):
    files = files_df(spark, {1: bars([20, 80, 140, 200]), 2: bars([20, 80, 140, 200])})
    found = spark.createDataFrame([(1, True)], "file_id long, has_qr boolean")
    assert {r.file_id: r.flag for r in audit.audit_files(files, qr=found).collect()} == {1: 2, 2: 1}
