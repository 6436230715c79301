"""Stock inside the shelf: masking, edges, product blobs, areas and rates.

Only photos with flag 1 get this work. Their shelf rectangles are brought to
the pixels rather than the pixels to the rectangles: the rectangle table is
broadcast when its row count is below a checked bound, which the audit table's runs
never exceed; above it the photos are shuffled once by their id to meet their rectangles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.blobs import border_areas, product_blobs
from shelfscope.functions.pixels import as_bgr, contrast, grey, mask_runs, median3, strong_edges, thin_edges
from shelfscope.operators.contours import contour_area, extract_contours
from shelfscope.operators.masks import RUNS_SCHEMA, by_photo, product_mask
from shelfscope.session import pixel_tasks

FILL = 0.75                      # share of a product blob's outline that counts as stock
BROADCAST_MAX_ROWS = 4_000_000   # about 160 MB of rectangles; above that, a shuffled hash join
PIXEL_COLUMNS = ["file_id", "height", "width", "n_channels", "data"]

MASKED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("setting", T.LongType()),
    T.StructField("edge_pixels", T.LongType()),
    T.StructField("n_products", T.LongType()),
    T.StructField("n_holes", T.LongType()),
    T.StructField("product_area", T.DoubleType()),
    T.StructField("hole_area", T.DoubleType()),
])


def usable_regions(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("flag") == 1).select("file_id", "x1", "x2", "y1", "y2")


def attach_regions(files: DataFrame, regions: DataFrame,
                   max_broadcast_rows: int | None = None) -> DataFrame:
    """Pixels of the photos that have a region, with the region's columns.

    ``regions`` should already be materialized: when its row count is within
    ``max_broadcast_rows`` it is broadcast and no pixel is shuffled. Above the
    bound both sides are shuffled once by ``file_id`` and the small regions
    form the hash tables, so pixels are never sorted or held in memory.
    """
    bound = BROADCAST_MAX_ROWS if max_broadcast_rows is None else max_broadcast_rows
    side = F.broadcast(regions) if regions.count() <= bound else regions.hint("shuffle_hash")
    return files.select(*PIXEL_COLUMNS).join(side, "file_id", "inner")


def _clip(lo, hi, size):
    return max(0, min(int(lo), size)), max(0, min(int(hi), size))


def _masked(bgr, x1, x2, y1, y2):
    h, w = bgr.shape[:2]
    xa, xb = _clip(x1, x2, w)
    ya, yb = _clip(y1, y2, h)
    out = np.zeros_like(bgr)
    if xa < xb and ya < yb:
        out[ya:yb, xa:xb] = bgr[ya:yb, xa:xb]
    return out


def _mask_batches(batches):
    for batch in batches:
        c = batch.to_pydict()
        data = []
        for i in range(len(batch)):
            bgr = as_bgr(c["data"][i], c["height"][i], c["width"][i], c["n_channels"][i])
            if bgr is None:
                data.append(b"")
                continue
            data.append(_masked(bgr, c["x1"][i], c["x2"][i], c["y1"][i], c["y2"][i]).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_id"), batch.column("height"), batch.column("width"),
             pa.array(data, pa.binary())], names=MASKED_SCHEMA.fieldNames())


def mask_to_region(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """BGR pixels of each flag 1 photo, black outside [y1, y2) x [x1, x2) clipped to the frame."""
    joined = attach_regions(files, usable_regions(verdicts))
    return joined.mapInArrow(_mask_batches, MASKED_SCHEMA, profile=pixel_tasks(files.sparkSession))


# Pixels farther than this from the shelf rectangle are black after masking
# and stay zero through median, contrast, Sobel and suppression (each reads a
# 3x3 neighbourhood), so edge detection only needs the rectangle plus this margin.
EDGE_MARGIN = 6


@dataclass(frozen=True)
class EdgeSetting:
    """How edges are found: the contrast filter (see ``pixels.contrast``) and Canny's two thresholds."""
    contrast: str = "range"
    low: float = 50
    high: float = 255


def shelf_edges(bgr, x1, x2, y1, y2, median: int = 3, settings: Sequence[EdgeSetting] = (EdgeSetting(),)):
    """Canny edges of the masked photo for each setting, computed on the rectangle and its margin.

    Returns the edge masks of the crop and the crop's top-left (y0, x0). The
    result equals the edges of the whole masked frame: outside the crop every
    stage is zero, and where the crop meets the frame edge the border
    repetition is the frame's own. What settings have in common is computed once.
    """
    h, w = bgr.shape[:2]
    xa, xb = _clip(x1, x2, w)
    ya, yb = _clip(y1, y2, h)
    if xa >= xb or ya >= yb:
        return [np.zeros((0, 0), dtype=bool)] * len(settings), 0, 0
    y0, y_end = max(0, ya - EDGE_MARGIN), min(h, yb + EDGE_MARGIN)
    x0, x_end = max(0, xa - EDGE_MARGIN), min(w, xb + EDGE_MARGIN)
    crop = np.zeros((y_end - y0, x_end - x0, 3), dtype=np.uint8)
    crop[ya - y0:yb - y0, xa - x0:xb - x0] = bgr[ya:yb, xa:xb]
    g = grey(crop)
    if median == 3:
        g = median3(g)
    elif median != 1:
        raise ValueError("only 3x3 or no median filtering is supported")
    least = {}
    for s in settings:
        least[s.contrast] = min(s.low, s.high, least.get(s.contrast, s.low))
    thin = {mode: thin_edges(contrast(g, mode), low) for mode, low in least.items()}
    return [strong_edges(thin[s.contrast], min(s.low, s.high), max(s.low, s.high)) for s in settings], y0, x0


def edge_mask(bgr, x1, x2, y1, y2, median: int = 3, mode: str = "range",
              low: float = 50, high: float = 255) -> np.ndarray:
    """Edges of the masked photo as a full-frame mask: grey, median, contrast filter, Canny."""
    out = np.zeros(bgr.shape[:2], dtype=bool)
    (part,), y0, x0 = shelf_edges(bgr, x1, x2, y1, y2, median, [EdgeSetting(mode, low, high)])
    out[y0:y0 + part.shape[0], x0:x0 + part.shape[1]] = part
    return out


def _each_photo_edges(batches, median, settings):
    """Per photo: its id and frame size, and the edges of its shelf as ``shelf_edges`` gives them."""
    for batch in batches:
        c = batch.to_pydict()
        for i in range(len(batch)):
            h, w = c["height"][i], c["width"][i]
            bgr = as_bgr(c["data"][i], h, w, c["n_channels"][i])
            if bgr is not None:
                found = shelf_edges(bgr, c["x1"][i], c["x2"][i], c["y1"][i], c["y2"][i], median, settings)
                yield c["file_id"][i], h, w, *found


def _edge_runs(median, edge):
    def run(batches):
        for fid, h, w, (part,), y0, x0 in _each_photo_edges(batches, median, [edge]):
            ys, a, b = mask_runs(part)
            n = len(ys)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, fid, dtype=np.int64)),
                     pa.array(np.full(n, h, dtype=np.int32)), pa.array(np.full(n, w, dtype=np.int32)),
                     pa.array(ys + np.int32(y0)), pa.array(a + np.int32(x0)), pa.array(b + np.int32(x0))],
                    names=RUNS_SCHEMA.fieldNames())
    return run


def extract_edges(files: DataFrame, verdicts: DataFrame, median: int = 3, edge: EdgeSetting = EdgeSetting()) -> DataFrame:
    """Edge runs of each flag 1 photo after masking it to its shelf.

    Masking, grey conversion, median, contrast filter and Canny are fused in one
    narrow Arrow job; only the edge runs leave the task.
    """
    joined = attach_regions(files, usable_regions(verdicts))
    return joined.mapInArrow(_edge_runs(median, edge), RUNS_SCHEMA, profile=pixel_tasks(files.sparkSession))


def product_borders(files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Borders (with areas) of the product blobs of every flag 1 photo."""
    return contour_area(extract_contours(product_mask(by_photo(extract_edges(files, verdicts)))))


def _measure(median, settings):
    def run(batches):
        rows = [(fid, k, int(part.sum()), *border_areas(product_blobs(part, y0, x0, h, w)))
                for fid, h, w, parts, y0, x0 in _each_photo_edges(batches, median, settings)
                for k, part in enumerate(parts)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=PRODUCTS_SCHEMA.fieldNames())
    return run


def measure_products(files: DataFrame, verdicts: DataFrame, settings: Sequence[EdgeSetting] = (EdgeSetting(),),
                     median: int = 3) -> DataFrame:
    """Counts and areas of the product blobs of each flag 1 photo, for every edge setting.

    ``setting`` is the place in ``settings``; ``product_area`` and ``hole_area`` sum what the
    outer and the hole borders enclose (``verdicts`` should be materialized). Each photo is
    decoded once for all settings, and its few numbers are all that leaves the task.
    """
    joined = attach_regions(files, usable_regions(verdicts))
    return joined.mapInArrow(_measure(median, settings), PRODUCTS_SCHEMA, profile=pixel_tasks(files.sparkSession))


def shelf_size() -> Column:
    return (F.col("y2") - F.col("y1")).cast("long") * (F.col("x2") - F.col("x1")).cast("long")


def stock(fill: float = FILL, holes: str = "add") -> Column:
    """``fill`` times the area inside all product borders.

    ``holes="add"`` counts hole borders as stock like outer ones; ``"subtract"`` takes them away.
    """
    if holes not in ("add", "subtract"):
        raise ValueError("holes must be 'add' or 'subtract'")
    inside = F.col("product_area") + F.col("hole_area") * (1 if holes == "add" else -1)
    return F.lit(float(fill)) * inside


def stocked_area(verdicts: DataFrame, products: DataFrame, fill: float = FILL, holes: str = "add") -> DataFrame:
    """Stocked area of each flag 1 photo (see ``stock``); 0 without products."""
    usable = verdicts.filter(F.col("flag") == 1).select("file_id")
    return usable.join(products, "file_id", "left").select(
        "file_id", F.coalesce(stock(fill, holes), F.lit(0.0)).alias("stocked_area"))


def vacancy_rate(verdicts: DataFrame, stocked: DataFrame) -> DataFrame:
    """Shelf area and empty share per photo; measures are NULL unless flag is 1.

    total_area = (y2 - y1) * (x2 - x1); vacancy_rate = 1 - stocked / total,
    NULL when total is 0. The rate is a heuristic score and is not clamped.
    """
    usable = F.col("flag") == 1
    total = F.when(usable, shelf_size())
    joined = verdicts.join(stocked, "file_id", "left")
    stock = F.when(usable, F.coalesce(F.col("stocked_area"), F.lit(0.0)))
    out = joined.select(*[c for c in verdicts.columns], total.alias("total_area"), stock.alias("stocked_area"))
    return out.withColumn(
        "vacancy_rate",
        F.when(usable, F.lit(1.0) - F.try_divide(F.col("stocked_area"), F.col("total_area").cast("double"))))


def count_products(verdicts: DataFrame, products: DataFrame) -> DataFrame:
    """Product blobs (outer borders) and their holes per flag 1 photo."""
    usable = verdicts.filter(F.col("flag") == 1).select("file_id")
    none = F.lit(0).cast("long")
    return usable.join(products, "file_id", "left").select(
        "file_id", F.coalesce("n_products", none).alias("n_products"), F.coalesce("n_holes", none).alias("n_holes"))
