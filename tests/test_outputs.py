"""Jobs that write tables: quarantine, clean rows, report folders, reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import audit, photo_jobs, uploads
from shelfscope.session import output_dir


@pytest.fixture()
def out_root(spark):
    root = tempfile.mkdtemp(prefix="outputs-")
    spark.conf.set("shelfscope.output.dir", root)
    yield root
    spark.conf.unset("shelfscope.output.dir")


def test_ingest_writes_clean_and_quarantine(spark, odd, out_root):
    rows = uploads.ingest_uploads(spark, odd)
    folder = output_dir(spark, "uploads", odd)
    clean = spark.read.parquet(f"{folder}/clean")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    assert clean.count() == rows.filter(F.col("status") == "ok").count()
    assert quarantine.filter(F.col("status") != "bad_record").count() == rows.filter(F.col("status") != "ok").count()
    assert rows.count() == rows.select("upload_id").distinct().count()


def test_validate_quarantines_bad_files(spark, odd, out_root):
    checks = photo_jobs.validate_photo_files(spark, odd)
    folder = output_dir(spark, "photo_file_checks", odd)
    bad = spark.read.parquet(f"{folder}/quarantine")
    assert bad.count() == checks.filter(F.col("status") != "ok").count() > 0


def test_report_overwrites_on_rerun(spark, sf001, out_root):
    first = photo_jobs.write_report(spark, sf001).collect()
    second = photo_jobs.write_report(spark, sf001).collect()
    folder = output_dir(spark, "audit_report", sf001)
    written = spark.read.parquet(folder)
    assert written.count() == len(first) == len(second)
    assert sorted(first, key=repr) == sorted(second, key=repr)


def test_report_text(spark):
    rows = spark.createDataFrame(
        [(1, 1, 100, 37.0, 0.63), (2, 1, 100, 162.0, -0.625), (3, 3, None, None, None),
         (4, 1, 100, 100.2, -0.002), (5, 2, None, None, None), (6, 1, 100, 87.5, 0.125)],
        "file_id long, flag int, total_area long, stocked_area double, vacancy_rate double")
    got = {r.file_id: (r.message, r.rate_text) for r in audit.report_rows(rows).collect()}
    assert got[1][1] == "0.63" and got[2][1] == "-0.62" and got[3][1] is None
    assert got[4][1] == "0.00" and got[6][1] == "0.13"
    assert "QR" in got[5][0] and "glare" in got[3][0] and "usable" in got[1][0]
