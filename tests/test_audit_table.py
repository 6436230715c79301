"""The audit table that jobs share: what it reads again, and what half a run leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import audit, audit_table, photo_jobs, reviews, uploads
from shelfscope.sources import tables
from tests.helpers import bars, files_df, frame


@pytest.fixture
def audited(monkeypatch):
    """The ids that each audit run decodes."""
    runs, run = [], audit.audit_files

    def note(files, *args, **more):
        runs.append(sorted(r.file_id for r in files.select("file_id").collect()))
        return run(files, *args, **more)

    monkeypatch.setattr(audit, "audit_files", note)
    return runs


def rows_of(df):
    return sorted(df.select(*audit.AUDIT_COLUMNS).collect(), key=repr)


def test_only_new_data_files_are_audited(spark, tmp_path, audited):
    base = str(tmp_path)
    path = tables.table_path(base, "photo_files")
    add = lambda images, mode="append": files_df(spark, images).coalesce(1).write.mode(mode).parquet(path)
    add({1: bars([20, 80, 140, 200]), 2: frame()})
    first = rows_of(photo_jobs.audit_photos(spark, base))
    assert rows_of(photo_jobs.audit_photos(spark, base)) == first and audited == [[1, 2]]
    add({3: bars([20, 65, 110, 155, 200]), 4: (1, 1, 3, b"")})
    both = rows_of(photo_jobs.audit_photos(spark, base))
    assert audited == [[1, 2], [3, 4]] and [r for r in both if r.file_id < 3] == first
    assert both == rows_of(audit.audit_photos(spark, base))
    audited.clear()
    audit_table.photo_audits(spark, base, audit.Thresholds(min_bars=5))          # other thresholds, a table of their own
    assert audited == [[1, 2, 3, 4]]
    add({1: frame()}, "overwrite")
    assert [(r.file_id, r.flag) for r in photo_jobs.audit_photos(spark, base).collect()] == [(1, 3)]


def test_a_run_that_died_counts_for_nothing(spark, tmp_path, audited, monkeypatch):
    base = str(tmp_path)
    for k in (1, 2, 3):
        files_df(spark, {k: bars([20, 80, 140, 200])}).coalesce(1).write.mode("append").parquet(tables.table_path(base, "photo_files"))
    folder = audit_table.table_folder(spark, base, audit.Thresholds())
    lost = spark.createDataFrame([(9, True, 1, 4, 0, 0, 0, 0, 0, 0.0, 0.0, 5)], f"{audit_table.FILE_AUDITS}, part long")
    lost.write.parquet(f"{folder}/audits/run=died")                              # made up: audits that no list of parts names
    assert audit_table.photo_audits(spark, base, only_if_complete=True) is None and not audited
    monkeypatch.setattr(audit_table.vacancy, "BROADCAST_MAX_ROWS", 2)            # runs of two photos
    assert sorted(r.file_id for r in photo_jobs.audit_photos(spark, base).collect()) == [1, 2, 3]
    assert sorted(map(len, audited)) == [1, 2]


def test_reports_after_the_first_decode_no_photo(spark, sf001, tmp_path, audited):
    base = str(tmp_path)
    for name in tables.SCHEMAS:
        (tmp_path / f"{name}.parquet").symlink_to(tables.table_path(sf001, name))
    uploads.audit_uploads(spark, base)
    assert len(audited) == 1
    jobs = (uploads.daily_flag_counts, uploads.shop_flag_rates, uploads.latest_shelf_status, uploads.weekly_shelf_coverage,
            photo_jobs.write_report, reviews.review_agreement, reviews.vacancy_error_vs_reviews, reviews.sample_for_review)
    for job in jobs:
        job(spark, base).collect()
    assert len(audited) == 1


def test_append_new_repeats_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(6).select("id", F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 2).cast("int")).alias("day"))
    for part in (rows.where("id < 0"), rows.where("id < 3"), rows.where("id > 1"), rows):
        uploads.append_new(part, path, "id", "day")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(6))
