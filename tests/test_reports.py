"""Report queries over the odd tables against plain-Python recomputation."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from shelfscope.plans import uploads
from shelfscope.sources import tables


@pytest.fixture(scope="module")
def audited(spark, odd):
    return uploads.audited_uploads(spark, odd).collect()


@pytest.fixture(scope="module")
def cities(spark, odd):
    return {r.shop_id: r.city.strip().lower() for r in tables.shops(spark, odd).collect()}


@pytest.fixture(scope="module")
def registry(spark, odd):
    return {r.shelf_id: r for r in uploads.fold_crawls(tables.crawls(spark, odd)).collect()}


def monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def test_daily_counts(spark, odd, audited):
    got = {r.upload_day: r for r in uploads.daily_flag_counts(spark, odd).collect()}
    days = collections.defaultdict(list)
    for r in audited:
        days[r.received_at.date()].append(r)
    assert set(got) == set(days)
    for day, rs in days.items():
        g = got[day]
        assert (g.n_uploads, g.n_usable, g.n_qr, g.n_abnormal, g.n_unreadable) == (
            len(rs), sum(r.flag == 1 for r in rs), sum(r.flag == 2 for r in rs),
            sum(r.flag == 3 for r in rs), sum(not r.readable for r in rs))


def test_rollup_city_week(spark, odd, audited, cities):
    got = {(r.city, r.week_start): r for r in uploads.vacancy_rollup_city_week(spark, odd).collect()}
    groups = collections.defaultdict(list)
    for r in audited:
        if r.flag == 1 and r.shop_id in cities:
            c, w = cities[r.shop_id], monday(r.received_at.date())
            for key in ((c, w), (c, None), (None, None)):
                groups[key].append(r.vacancy_rate)
    assert set(got) == set(groups)
    for key, rates in groups.items():
        vals = [v for v in rates if v is not None]
        assert got[key].n == len(rates)
        assert close(got[key].avg_vacancy, sum(vals) / len(vals) if vals else None)


def test_top_empty_shelves(spark, odd, audited, cities):
    got = uploads.top_empty_shelves(spark, odd).collect()
    per = collections.defaultdict(list)
    for r in audited:
        if r.flag == 1 and r.shelf_id is not None and r.vacancy_rate is not None and r.shop_id in cities:
            per[(cities[r.shop_id], r.shelf_id)].append(r.vacancy_rate)
    ranked = collections.defaultdict(list)
    for (c, s), v in per.items():
        if len(v) >= 3:
            ranked[c].append((-sum(v) / len(v), s, len(v)))
    want = []
    for c, items in ranked.items():
        for i, (neg, s, n) in enumerate(sorted(items)[:10]):
            want.append((c, i + 1, s, n))
    assert sorted((r.city, r.rank, r.shelf_id, r.n) for r in got) == sorted(want)


def test_shop_rates_and_names(spark, odd, audited):
    got = {r.shop_id: r for r in uploads.shop_flag_rates(spark, odd).collect()}
    names = {r.shop_id: r.shop_name.strip(" \t\n\r") for r in tables.shops(spark, odd).collect()}
    per = collections.Counter((r.shop_id, r.flag) for r in audited)
    shops = {r.shop_id for r in audited}
    assert set(got) == shops
    for s in shops:
        n = sum(per[(s, f)] for f in (1, 2, 3))
        assert (got[s].n_uploads, got[s].n_abnormal) == (n, per[(s, 3)])
        assert got[s].shop_name == names.get(s)


def test_stale_and_coverage(spark, odd, audited, registry):
    as_of = max(r.received_at for r in tables.uploads(spark, odd).collect())
    active = {s: r for s, r in registry.items() if r.status == "active"}
    recent = {r.shelf_id for r in audited if r.flag == 1 and r.received_at > as_of - dt.timedelta(days=30)}
    got = {r.shelf_id for r in uploads.stale_shelves(spark, odd).collect()}
    assert got == set(active) - recent
    cov = uploads.weekly_shelf_coverage(spark, odd).collect()
    n_active = collections.Counter(r.shop_id for r in active.values())
    days = [r.received_at.date() for r in tables.uploads(spark, odd).collect()]
    weeks = {monday(min(days)) + dt.timedelta(weeks=k) for k in range((monday(max(days)) - monday(min(days))).days // 7 + 1)}
    assert {r.week_start for r in cov} == weeks
    assert len(cov) == len(n_active) * len(weeks)
    covered = collections.defaultdict(set)
    for r in audited:
        if r.flag == 1 and r.shelf_id in active:
            covered[(active[r.shelf_id].shop_id, monday(r.received_at.date()))].add(r.shelf_id)
    for r in cov:
        assert r.n_active == n_active[r.shop_id]
        assert r.n_covered == len(covered[(r.shop_id, r.week_start)])


def test_bar_counts_vs_registry(spark, odd, audited, registry):
    got = {r.upload_id: r for r in uploads.bar_count_vs_registry(spark, odd).collect()}
    want = {r.upload_id: r.n_bars - registry[r.shelf_id].layers for r in audited
            if r.readable and r.flag in (1, 3) and r.shelf_id in registry
            and registry[r.shelf_id].layers is not None}
    assert {k: v.diff for k, v in got.items()} == want


def test_approximate_reports(spark, odd, audited, cities):
    rates = collections.defaultdict(list)
    for r in audited:
        if r.flag == 1 and r.vacancy_rate is not None and r.shop_id in cities:
            rates[cities[r.shop_id]].append(r.vacancy_rate)
    for r in uploads.approx_vacancy_quantiles(spark, odd).collect():
        vals = sorted(rates[r.city])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1
    ups = {r.upload_id: r for r in tables.uploads(spark, odd).collect()}
    shelves = collections.defaultdict(set)
    for r in ups.values():
        if r.shelf_id is not None:
            shelves[r.received_at.date()].add(r.shelf_id)
    for r in uploads.approx_distinct_shelves_daily(spark, odd).collect():
        exact = len(shelves[r.day])
        assert abs(r.n_shelves - exact) <= 0.15 * exact


def test_bar_layout_outliers(spark, odd, audited):
    per = collections.defaultdict(list)
    for r in audited:
        if r.readable and r.flag in (1, 3) and r.n_bars > 0 and r.shelf_id is not None:
            per[r.shelf_id].append(r)
    want = set()
    for shelf, rs in per.items():
        if len(rs) < 3:
            continue
        bars = sorted(r.n_bars for r in rs)
        median = bars[(len(bars) + 1) // 2 - 1]
        want |= {(r.upload_id, median) for r in rs if abs(r.n_bars - median) >= 2}
    got = {(r.upload_id, r.median_bars) for r in uploads.bar_layout_outliers(spark, odd).collect()}
    assert got == want
