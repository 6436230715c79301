"""Bar selection, shelf rectangles, verdicts and vacancy from given shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import shelves, vacancy
from shelfscope.sources.tables import POLY

BOX_SCHEMA = f"file_id long, contour_id int, area double, corners {POLY.simpleString()}"


def boxes(spark, rows):
    data = [(fid, cid, area, [{"x": x, "y": y} for x, y in pts]) for fid, cid, area, pts in rows]
    return spark.createDataFrame(data, BOX_SCHEMA)


def test_diagonal_ratio_and_level_diagonal(spark):
    df = boxes(spark, [(1, 0, 5000.0, [(10, 60), (8, 40), (208, 20), (210, 40)]),
                       (2, 0, 5000.0, [(8, 40), (208, 20), (210, 40), (10, 60)])])
    got = {r.file_id: r.ratio for r in shelves.select_bars(df).collect()}
    assert got == {1: pytest.approx(4.95)}


def regions_of(spark, rows, header_bars=5):
    bars = shelves.select_bars(boxes(spark, rows))
    return {r.file_id: r for r in shelves.shelf_regions(shelves.bar_summary(bars), header_bars).collect()}


def test_single_bar_region(spark):
    r = regions_of(spark, [(1, 0, 5000.0, [(10, 60), (8, 40), (208, 20), (210, 40)])])[1]
    assert (r.x1, r.x2, r.y1, r.y2) == (9, 209, 30, 50)


def test_negative_coordinates_floor(spark):
    r = regions_of(spark, [(1, 0, 5000.0, [(-1, 60), (-2, 40), (198, 30), (199, 50)])])[1]
    assert r.x1 == -2


def test_equal_ratio_lowest_contour_wins(spark):
    a = [(50, 60), (50, 40), (250, 40), (250, 60)]
    b = [(10, 160), (10, 140), (210, 140), (210, 160)]
    r = regions_of(spark, [(1, 3, 5000.0, b), (1, 1, 5000.0, a)])[1]
    assert (r.x1, r.x2) == (50, 250)
    summary = shelves.key_bars(shelves.bar_summary(shelves.select_bars(boxes(
        spark, [(1, 3, 5000.0, b), (1, 1, 5000.0, a), (1, 2, 5000.0, a)])))).collect()[0]
    assert (summary.n_bars, summary.flattest_id, summary.top_id, summary.bottom_id) == (3, 1, 1, 3)


def test_classify_rules(spark):
    photos = spark.createDataFrame([(i, True) for i in range(1, 5)] + [(5, False)],
                                   "file_id long, readable boolean")
    regions = spark.createDataFrame(
        [(1, 4, 0, 10, 0, 10), (2, 2, 0, 10, 0, 10), (3, 5, 0, 10, 0, 10)],
        "file_id long, n_bars long, x1 int, x2 int, y1 int, y2 int")
    qr = spark.createDataFrame([(3, True), (4, False)], "file_id long, has_qr boolean")
    got = {r.file_id: (r.flag, r.n_bars, r.x1) for r in shelves.classify_photos(photos, regions, qr).collect()}
    assert got == {1: (1, 4, 0), 2: (3, 2, 0), 3: (2, 5, None), 4: (3, 0, None), 5: (3, 0, None)}


def verdict_rows(spark, rows):
    return spark.createDataFrame(rows, "file_id long, readable boolean, flag int, n_bars long, "
                                       "x1 int, x2 int, y1 int, y2 int")


PRODUCTS = "file_id long, product_area double, hole_area double"


@pytest.mark.parametrize("holes,expected", [("add", [15000.0, 45000.0, 0.0, 75.0]),
                                            ("subtract", [15000.0, 9000.0, 0.0, 75.0])])
def test_vacancy_cases(spark, holes, expected):
    v = verdict_rows(spark, [(1, True, 1, 4, 0, 200, 0, 200), (2, True, 1, 4, 0, 200, 0, 200),
                             (3, True, 1, 4, 0, 200, 0, 200), (4, True, 1, 4, 5, 5, 0, 10),
                             (5, True, 3, 2, 0, 10, 0, 10)])
    b = spark.createDataFrame([(1, 20000.0, 0.0), (2, 36000.0, 24000.0), (4, 100.0, 0.0), (5, 50.0, 0.0)], PRODUCTS)
    stocked = vacancy.stocked_area(v, b, holes=holes)
    rates = {r.file_id: r for r in vacancy.vacancy_rate(v, stocked).collect()}
    assert [rates[i].stocked_area for i in (1, 2, 3, 4)] == expected
    assert rates[3].vacancy_rate == 1.0 and rates[3].total_area == 40000
    assert rates[4].total_area == 0 and rates[4].vacancy_rate is None
    assert (rates[5].total_area, rates[5].stocked_area, rates[5].vacancy_rate) == (None, None, None)
    want = {"add": -0.125, "subtract": 0.775}[holes]
    assert rates[2].vacancy_rate == pytest.approx(want)


def test_bar_summary_ignores_partitioning(spark):
    rows = [(f, c, 4000.0, [(0, 10 * c + 10), (0, 10 * c), (40 + c, 10 * c), (40 + c, 10 * c + 10)])
            for f in range(6) for c in range(5)]
    df = boxes(spark, rows)
    a = shelves.shelf_regions(shelves.bar_summary(shelves.select_bars(df.repartition(1))))
    b = shelves.shelf_regions(shelves.bar_summary(shelves.select_bars(df.repartition(4, F.col("contour_id")))))
    assert sorted(a.collect()) == sorted(b.collect())
