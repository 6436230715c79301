"""Audits above the broadcast bound give the same rows as below it."""

from __future__ import annotations

import shutil

from shelfscope.operators import vacancy
from shelfscope.plans import audit
from shelfscope.sources import tables
from tests.helpers import bars, files_df


def test_shuffled_join_equals_broadcast(spark, sf01, tmp_path, monkeypatch):
    spaced = tmp_path / "a folder"
    spaced.mkdir()
    shutil.copyfile(f"{sf01}/photo_files.parquet", spaced / "photo_files.parquet")
    files = tables.photo_files(spark, str(spaced))
    want = sorted(audit.audit_files(files).collect(), key=repr)
    assert sum(r.flag == 1 for r in want) > 5
    monkeypatch.setattr(vacancy, "BROADCAST_MAX_ROWS", 1)
    assert sorted(audit.audit_files(files).collect(), key=repr) == want


def test_photos_made_by_a_job(spark, monkeypatch):
    images = {i: bars([20, 80, 140, 200 - i]) for i in range(4)}
    df = files_df(spark, images)
    want = sorted(audit.audit_files(df).collect(), key=repr)
    monkeypatch.setattr(vacancy, "BROADCAST_MAX_ROWS", 1)
    assert sorted(audit.audit_files(df).collect(), key=repr) == want
    assert all(r.flag == 1 for r in want)
