"""Masks as interval rows, and the morphology that works on them.

A mask is a table of maximal horizontal runs ``(file_id, height, width, y, x_lo,
x_hi)``, both ends inclusive. An empty mask has no rows. Dilation and erosion
are interval arithmetic plus a per-scanline merge (gaps and islands over a
window), so they run as Spark SQL with whole-stage code generation; no pixel
array is ever built for them.

All operators here keep rows of one photo together: callers partition the runs
by ``file_id`` once and every later window (``file_id, y``) and grouping
(``file_id``) reuses that partitioning without another shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.pixels import (ORANGE_HI, ORANGE_LO, PixelPlanes, as_bgr, finder_candidates,
                                          light_stats, mask_runs)
from shelfscope.session import pixel_tasks

RUN_COLUMNS = ["file_id", "height", "width", "y", "x_lo", "x_hi"]

RUNS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x_lo", T.IntegerType()),
    T.StructField("x_hi", T.IntegerType()),
])

# Rows of the fused pixel pass: kind 0 describes a photo, 1 is a lit run of the
# colour mask, 2 is a scanline hit of the QR finder pattern.
PHOTO, RUN, FINDER = 0, 1, 2
FEATURES_SCHEMA = T.StructType([
    T.StructField("kind", T.IntegerType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x_lo", T.IntegerType()),
    T.StructField("x_hi", T.IntegerType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("u", T.DoubleType()),
    T.StructField("mean_v", T.DoubleType()),
    T.StructField("glare_share", T.DoubleType()),
])


class _FeatureRows:
    """Column buffers for the feature rows of one input batch, built into one Arrow batch."""

    NUMERIC = [("kind", np.int32, pa.int32()), ("file_id", np.int64, pa.int64()),
               ("height", np.int32, pa.int32()), ("width", np.int32, pa.int32()),
               ("y", np.int32, pa.int32()), ("x_lo", np.int32, pa.int32()), ("x_hi", np.int32, pa.int32()),
               ("cx", np.float64, pa.float64()), ("u", np.float64, pa.float64()),
               ("mean_v", np.float64, pa.float64()), ("glare_share", np.float64, pa.float64())]

    def __init__(self):
        self.parts = {name: [] for name, _, _ in self.NUMERIC}
        self.valid = {name: [] for name, _, _ in self.NUMERIC}
        self.readable = []

    def add(self, n, readable, **cols):
        for name, dtype, _ in self.NUMERIC:
            value = cols.get(name)
            if value is None:
                self.parts[name].append(np.zeros(n, dtype))
                self.valid[name].append(np.zeros(n, bool))
            else:
                self.parts[name].append(np.broadcast_to(np.asarray(value, dtype), (n,)))
                self.valid[name].append(np.ones(n, bool))
        self.readable.append(np.full(n, readable))

    def batch(self) -> pa.RecordBatch:
        arrays = {}
        for name, _, typ in self.NUMERIC:
            values = np.concatenate(self.parts[name])
            valid = np.concatenate(self.valid[name])
            arrays[name] = pa.array(values, typ, mask=~valid) if not valid.all() else pa.array(values, typ)
        arrays["readable"] = pa.array(np.concatenate(self.readable), pa.bool_())
        return pa.RecordBatch.from_arrays([arrays[n] for n in FEATURES_SCHEMA.fieldNames()],
                                          names=FEATURES_SCHEMA.fieldNames())


def _features_fn(lo, hi, dark, want_runs, want_finder):
    def run(batches):
        for batch in batches:
            cols = batch.to_pydict()
            out = _FeatureRows()
            for fid, h, w, c, data in zip(cols["file_id"], cols["height"], cols["width"],
                                          cols["n_channels"], cols["data"]):
                bgr = as_bgr(data, h or 0, w or 0, c or 0)
                if bgr is None:
                    out.add(1, False, kind=PHOTO, file_id=fid, height=h, width=w)
                    continue
                planes = PixelPlanes(bgr)
                mean_v, glare = light_stats(bgr, planes)
                out.add(1, True, kind=PHOTO, file_id=fid, height=h, width=w, mean_v=mean_v,
                        glare_share=glare)
                if want_runs:
                    ys, a, b = mask_runs(planes.in_range(lo, hi))
                    if len(ys):
                        out.add(len(ys), True, kind=RUN, file_id=fid, height=h, width=w, y=ys,
                                x_lo=a, x_hi=b)
                if want_finder:
                    fy, fx, fu = finder_candidates(bgr, dark, planes.v)
                    if len(fy):
                        out.add(len(fy), True, kind=FINDER, file_id=fid, height=h, width=w, y=fy,
                                cx=fx, u=fu)
            if out.readable:
                yield out.batch()
    return run


def photo_features(files: DataFrame, lo=ORANGE_LO, hi=ORANGE_HI, dark: int = 128,
                   want_runs: bool = True, want_finder: bool = True) -> DataFrame:
    """One pass over the pixels emitting everything the shelf search needs.

    For each photo_files row: a photo row (size, readable flag and, when
    readable, mean brightness and glare share); for readable photos, the runs
    of pixels inside the HSV range ``lo``..``hi`` and the
    scanline hits of the QR finder pattern (pixels darker than ``dark``).
    Decoding happens once per photo, inside a narrow ``mapInArrow`` job; pixel
    bytes are never shuffled and only these small rows leave the task.
    """
    cols = files.select("file_id", "height", "width", "n_channels", "data")
    return cols.mapInArrow(_features_fn(tuple(lo), tuple(hi), dark, want_runs, want_finder),
                           FEATURES_SCHEMA, profile=pixel_tasks(files.sparkSession))


def by_photo(df: DataFrame, frames: int = 1) -> DataFrame:
    """Hash-partition rows by file_id into ``spark.sql.shuffle.partitions`` parts.

    Where each stored photo is searched as several ``frames``, there are as many times
    more parts, so that none grows.

    Every later per-photo step (scanline windows, merges, grouped tracing)
    reuses this partitioning without another shuffle. The count is explicit
    because the rows are small but the work per row is large: adaptive
    execution would otherwise coalesce them into a few partitions by bytes
    and serialise the per-photo Python work.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n * frames, "file_id")


def feature_runs(features: DataFrame) -> DataFrame:
    return features.filter(F.col("kind") == RUN).select(*RUN_COLUMNS)


def feature_photos(features: DataFrame, with_light: bool = False) -> DataFrame:
    cols = ["file_id", "height", "width", "readable"] + (["mean_v", "glare_share"] if with_light else [])
    return features.filter(F.col("kind") == PHOTO).select(*cols)


def segment_colour(files: DataFrame, lo=ORANGE_LO, hi=ORANGE_HI) -> DataFrame:
    """Runs of pixels whose HSV values lie inside ``lo``..``hi`` (default: orange bars)."""
    return feature_runs(photo_features(files, lo, hi, want_finder=False))


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or touching runs of each scanline into maximal runs.

    Gaps and islands: ordered by ``x_lo``, a run opens a new island when it
    starts more than one pixel past the furthest end seen so far on its row.
    """
    w = Window.partitionBy("file_id", "y").orderBy("x_lo", "x_hi")
    reach = F.max("x_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = runs.withColumn(
        "_new", F.when(reach.isNull() | (F.col("x_lo") > reach + 1), 1).otherwise(0))
    island = opened.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (island.groupBy("file_id", "height", "width", "y", "_island")
            .agg(F.min("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi"))
            .select(*RUN_COLUMNS))


def dilate_mask(runs: DataFrame, kw: int = 6, kh: int = 3, iterations: int = 1,
                premerge: bool = False) -> DataFrame:
    """Dilate with a ``kw`` x ``kh`` rectangle anchored at its centre, ``iterations`` times.

    An output pixel (x, y) is lit iff an input pixel (x + dx, y + dy) is, with
    dx from -(kw // 2) to kw - 1 - kw // 2 and likewise for dy, repeated. For
    runs that is: widen [a, b] to [a - k*left, b + k*right], copy each run to
    the rows around it, clip to the frame and merge.

    By default the copies are merged once (one sort). ``premerge`` merges the
    widened runs before copying them too, which only pays off for masks so
    dense that widening joins most runs; on shelf bars and on edge masks of
    shelf photos the single merge measured faster.
    """
    ax, ay = kw // 2, kh // 2
    left, right = (kw - 1 - ax) * iterations, ax * iterations
    up, down = (kh - 1 - ay) * iterations, ay * iterations
    widened = runs.select(
        "file_id", "height", "width", "y",
        F.greatest(F.col("x_lo") - left, F.lit(0)).alias("x_lo"),
        F.least(F.col("x_hi") + right, F.col("width") - 1).alias("x_hi"))
    if up == 0 and down == 0:
        return merge_runs(widened)
    rows = merge_runs(widened) if premerge else widened
    copied = rows.select(
        "file_id", "height", "width",
        F.explode(F.sequence(F.greatest(F.col("y") - up, F.lit(0)),
                             F.least(F.col("y") + down, F.col("height") - 1))).alias("y"),
        "x_lo", "x_hi")
    return merge_runs(copied)


def erode_mask(runs: DataFrame, kw: int = 6) -> DataFrame:
    """Erode maximal runs horizontally with a ``kw`` x 1 rectangle.

    An output pixel is lit iff every input pixel of its window that lies in the
    frame is lit: [a, b] becomes [a + kw // 2, b - (kw - 1 - kw // 2)], an end on
    the frame edge staying put; empty runs vanish. Input runs must be maximal.
    """
    ax = kw // 2
    right = kw - 1 - ax
    lo = F.when(F.col("x_lo") == 0, F.lit(0)).otherwise(F.col("x_lo") + ax)
    hi = F.when(F.col("x_hi") == F.col("width") - 1, F.col("x_hi")).otherwise(F.col("x_hi") - right)
    return (runs.select("file_id", "height", "width", "y", lo.alias("x_lo"), hi.alias("x_hi"))
            .filter(F.col("x_lo") <= F.col("x_hi")))


def product_mask(runs: DataFrame, kw: int = 6, kh: int = 3, grow: int = 3) -> DataFrame:
    """Turn thin edges into blobs: dilate kw x kh, erode kw x 1, dilate ``grow`` times."""
    closed = erode_mask(dilate_mask(runs, kw, kh, 1), kw)
    return dilate_mask(closed, kw, kh, grow)


def lit_pixel_counts(photos: DataFrame, runs: DataFrame) -> DataFrame:
    """Lit pixels per readable photo and their share of the frame (0 when none)."""
    lit = runs.groupBy("file_id").agg(F.sum(F.col("x_hi") - F.col("x_lo") + 1).alias("lit_pixels"))
    readable = photos.filter("readable").select("file_id", "height", "width")
    joined = readable.join(lit, "file_id", "left")
    n = F.coalesce(F.col("lit_pixels"), F.lit(0)).cast("long")
    return joined.select(
        "file_id", n.alias("lit_pixels"),
        (n / (F.col("height").cast("long") * F.col("width").cast("long"))).alias("lit_share"))
