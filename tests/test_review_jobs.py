"""Review analytics and sampling checked against each other and brute force."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import audit, photo_jobs, reviews
from shelfscope.sources import tables


@pytest.fixture(scope="module")
def audits(spark, odd):
    return {r.file_id: r for r in audit.audit_photos(spark, odd).collect()}


def test_agreement_matches_grid_default(spark, odd):
    agree = reviews.review_agreement(spark, odd).collect()
    grid = {(r.min_bars, r.min_ratio, r.min_area): r for r in reviews.threshold_grid_search(spark, odd).collect()}
    assert len(grid) == 27
    default = grid[(4, 1.3, 3000.0)]
    assert default.n == sum(r.n for r in agree)
    assert default.agree == sum(r.n for r in agree if r.review_flag == r.audit_flag)
    by_flag = collections.defaultdict(float)
    for r in agree:
        by_flag[r.review_flag] += r.share
    assert all(abs(v - 1) < 1e-9 for v in by_flag.values())


def test_calibration_brute_force(spark, odd, audits):
    got = reviews.calibrate_fill_factor(spark, odd).collect()[0]
    revs = [r for r in tables.reviews(spark, odd).collect() if r.flag == 1 and r.vacancy_pct is not None]
    v = collections.defaultdict(list)
    for r in revs:
        v[r.file_id].append(r.vacancy_pct / 100)
    pairs = []
    for fid, vs in v.items():
        a = audits.get(fid)
        if a is not None and a.flag == 1 and a.total_area and a.total_area > 0:
            pairs.append(((a.stocked_area / 0.75) / a.total_area, sum(vs) / len(vs)))
    assert got.n_files == len(pairs)
    if pairs and sum(r * r for r, _ in pairs) > 0:
        f = sum(r * (1 - vv) for r, vv in pairs) / sum(r * r for r, _ in pairs)
        rmse = (sum((1 - f * r - vv) ** 2 for r, vv in pairs) / len(pairs)) ** 0.5
        assert got.fill_factor == pytest.approx(f) and got.rmse == pytest.approx(rmse, abs=1e-9)


def test_sample_sizes_and_membership(spark, odd, audits):
    rows = reviews.sample_for_review(spark, odd, seed=11).collect()
    assert len({r.file_id for r in rows}) == len(rows)
    m = collections.Counter(a.flag for a in audits.values())
    k = collections.Counter(r.flag for r in rows)
    for flag, count in m.items():
        assert k[flag] == max(1, int(count * 0.05 + 0.5))
    for r in rows:
        assert audits[r.file_id].flag == r.flag and audits[r.file_id].readable == r.readable


def test_annotations(spark, sf001):
    verdicts = {r.file_id: r for r in audit.audit_photos(spark, sf001).collect()}
    rows = photo_jobs.annotate(spark, sf001).collect()
    bars = photo_jobs.select_bars(spark, sf001).collect()
    drawn = {f for f, v in verdicts.items() if v.x1 is not None}
    assert {r.file_id for r in rows if r.layer == "shelf"} == drawn
    assert sum(r.layer == "bar" for r in rows) == sum(b.file_id in drawn for b in bars)
    for r in rows:
        assert (r.colour, r.thickness) == (("green", 1) if r.layer == "product" else ("red", 2))
        if r.layer == "product":
            assert verdicts[r.file_id].flag == 1
    shelf = [r for r in rows if r.layer == "shelf"][0]
    v = verdicts[shelf.file_id]
    assert [(p.x, p.y) for p in shelf.points] == [(v.x1, v.y1), (v.x1, v.y2), (v.x2, v.y2), (v.x2, v.y1)]


def test_cause_agreement_sums(spark, odd):
    causes = reviews.classify_abnormal_cause(spark, odd).collect()
    table = reviews.abnormal_cause_agreement(spark, odd).collect()
    reviewed = [r for r in causes if r.review_reason_code is not None]
    assert sum(r.n for r in table) == len(reviewed)
    assert sum(r.n for r in table if r.agrees) == sum(
        r.reason_code == r.review_reason_code for r in reviewed)
    shares = collections.defaultdict(float)
    for r in table:
        shares[r.reason_code] += r.share
    assert all(abs(v - 1) < 1e-9 for v in shares.values())
