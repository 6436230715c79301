"""Borders and blobs of interval masks.

Tracing a border is inherently sequential along the border, and no blob spans
two photos, so each photo's runs are handed to one grouped Arrow call
(``groupBy("file_id").applyInArrow``). A group is bounded by the frame size,
not by the data volume. Everything after tracing (areas, filters, sums) is
built-in Spark SQL.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.borders import blob_stats, trace_borders
from shelfscope.functions.pixels import label_runs
from shelfscope.sources.tables import POLY

CONTOURS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("contour_id", T.IntegerType()),
    T.StructField("is_hole", T.BooleanType()),
    T.StructField("points", POLY),
])

BLOBS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("blob_id", T.LongType()),
    T.StructField("n_pixels", T.LongType()),
    T.StructField("x_min", T.IntegerType()),
    T.StructField("x_max", T.IntegerType()),
    T.StructField("y_min", T.IntegerType()),
    T.StructField("y_max", T.IntegerType()),
])


def polygons_array(polys: list[np.ndarray]) -> pa.ListArray:
    """Arrow ``ARRAY<STRUCT<x, y>>`` from a list of (n, 2) point arrays."""
    lengths = np.array([len(p) for p in polys], dtype=np.int64)
    offsets = np.zeros(len(polys) + 1, dtype=np.int32)
    offsets[1:] = np.cumsum(lengths)
    flat = np.concatenate(polys) if polys else np.zeros((0, 2), dtype=np.int32)
    points = pa.StructArray.from_arrays(
        [pa.array(flat[:, 0].astype(np.int32)), pa.array(flat[:, 1].astype(np.int32))],
        names=["x", "y"])
    return pa.ListArray.from_arrays(pa.array(offsets), points)


def _photo_runs(table: pa.Table):
    ys = table.column("y").to_numpy()
    a = table.column("x_lo").to_numpy()
    b = table.column("x_hi").to_numpy()
    order = np.lexsort((a, ys))
    return (table.column("file_id")[0].as_py(), int(table.column("height")[0].as_py()),
            int(table.column("width")[0].as_py()), ys[order], a[order], b[order])


def _trace_group(table: pa.Table) -> pa.Table:
    fid, h, w, ys, a, b = _photo_runs(table)
    borders = trace_borders(ys, a, b, h, w)
    n = len(borders)
    return pa.Table.from_arrays([
        pa.array(np.full(n, fid, dtype=np.int64)),
        pa.array(np.arange(n, dtype=np.int32)),
        pa.array([hole for hole, _ in borders], pa.bool_()),
        polygons_array([pts for _, pts in borders]),
    ], schema=pa.schema([("file_id", pa.int64()), ("contour_id", pa.int32()),
                         ("is_hole", pa.bool_()),
                         ("points", pa.list_(pa.struct([("x", pa.int32()), ("y", pa.int32())])))]))


def extract_contours(runs: DataFrame) -> DataFrame:
    """Outer and hole borders of every blob, one row per border.

    ``contour_id`` numbers a photo's borders from 0 in the raster order of
    their first pixel, an outer border before a hole border at the same pixel.
    ``points`` holds the turning points of the border through pixel centres.
    """
    return runs.select(
        "file_id", "height", "width", "y", "x_lo", "x_hi"
    ).groupBy("file_id").applyInArrow(_trace_group, CONTOURS_SCHEMA)


def shoelace(points: str = "points"):
    """Unsigned polygon area of an ``ARRAY<STRUCT<x, y>>`` column, as a double."""
    pts = F.col(points)
    n = F.size(pts)

    def term(acc, i):
        nxt = (i + 1) % n
        return acc + (pts[i]["x"].cast("long") * pts[nxt]["y"].cast("long")
                      - pts[nxt]["x"].cast("long") * pts[i]["y"].cast("long"))

    twice = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0).cast("long"), term)
    return F.when(n < 3, F.lit(0.0)).otherwise(F.abs(twice).cast("double") / 2.0)


def contour_area(contours: DataFrame) -> DataFrame:
    """Add ``area``: half the absolute shoelace sum of the closed polygon."""
    return contours.withColumn("area", shoelace("points"))


def _label_group(table: pa.Table) -> pa.Table:
    fid, _, w, ys, a, b = _photo_runs(table)
    labels = label_runs(ys, a, b, w)
    first, count, x0, x1, y0, y1 = blob_stats(ys, a, b, w, labels)
    k = len(first)
    return pa.Table.from_arrays([
        pa.array(np.full(k, fid, dtype=np.int64)), pa.array(first.astype(np.int64)),
        pa.array(count.astype(np.int64)), pa.array(x0.astype(np.int32)),
        pa.array(x1.astype(np.int32)), pa.array(y0.astype(np.int32)), pa.array(y1.astype(np.int32)),
    ], names=BLOBS_SCHEMA.fieldNames())


def label_blobs(runs: DataFrame) -> DataFrame:
    """8-connected blobs of each photo's mask with size and bounding box.

    ``blob_id`` is the smallest raster index ``y * width + x`` of the blob.
    """
    return runs.select(
        "file_id", "height", "width", "y", "x_lo", "x_hi"
    ).groupBy("file_id").applyInArrow(_label_group, BLOBS_SCHEMA)
