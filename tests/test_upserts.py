"""Upserted tables: slices in any order, and reruns, give the one-shot result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import audit, uploads
from shelfscope.sources import tables


def median_time(df, col):
    return df.select(F.percentile_approx(col, 0.5)).first()[0]


def test_registry_upsert_out_of_order(spark, sf01):
    crawls = tables.crawls(spark, sf01)
    cut = median_time(crawls, "crawled_at")
    early, late = crawls.filter(F.col("crawled_at") < cut), crawls.filter(F.col("crawled_at") >= cut)
    out = tempfile.mkdtemp(prefix="registry-")
    uploads.upsert_registry(late, out)
    uploads.upsert_registry(early, out)
    got = uploads.upsert_registry(late, out)
    cols = ["shelf_id", "shop_id", "crawled_at", "n_crawls"]
    want = uploads.fold_crawls(crawls)
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_audit_and_status_upserts(spark, sf001):
    good, quarantine = uploads.audit_upload_rows(tables.uploads(spark, sf001), audit.audit_photos(spark, sf001))
    rows = good.collect()
    assert len({r.upload_id for r in rows}) == len(rows)
    cut = median_time(good, "received_at")
    early, late = good.filter(F.col("received_at") < cut), good.filter(F.col("received_at") >= cut)
    out = tempfile.mkdtemp(prefix="audits-")
    uploads.upsert_latest_status(late, f"{out}/audits", f"{out}/status")
    uploads.upsert_latest_status(early, f"{out}/audits", f"{out}/status")
    status = uploads.upsert_latest_status(early, f"{out}/audits", f"{out}/status")
    table = spark.read.parquet(f"{out}/audits").select(*good.columns)
    assert sorted(table.collect(), key=repr) == sorted(rows, key=repr)
    want = uploads.latest_status_rows(good)
    assert sorted(status.collect(), key=repr) == sorted(want.collect(), key=repr)
    raw = tables.distinct_uploads(spark, sf001)
    known = {r.file_id for r in tables.photo_files(spark, sf001, with_pixels=False).collect()}
    assert len(rows) == raw.filter(F.col("file_id").isin(list(known))).count()
    reasons = {r.reason for r in quarantine.collect()}
    assert reasons <= {"no_file", "unknown_file"}


def test_unreadable_log_stops_the_registry(spark, sf001, tmp_path):
    log = tmp_path / "log"
    log.mkdir()
    (log / "part-0.parquet").write_text("damaged on purpose for this test")
    with pytest.raises(Exception):
        uploads.upsert_registry(tables.crawls(spark, sf001), str(tmp_path))
    assert [p.name for p in log.iterdir()] == ["part-0.parquet"]
    assert not (tmp_path / "registry").exists()
