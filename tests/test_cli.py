"""The command-line runner writes a job's rows to the requested folder."""

from __future__ import annotations

import tempfile

from shelfscope.__main__ import main
from shelfscope.plans import reviews


def test_cli_writes_job_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/reasons"
    main(["plans.reviews.review_reason_counts", sf001, "--out", out, "--master", "local[2]"])
    written = sorted(spark.read.parquet(out).collect())
    assert written == sorted(reviews.review_reason_counts(spark, sf001).collect())
    main(["plans.reviews.review_reason_counts", sf001, "--out", out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() == len(written)
