"""From borders to shelf bars, shelf rectangles and verdicts.

Everything but the rectangle fit is built-in Spark SQL: filters, array
indexing, one partial/final aggregation per photo and equi-joins on file_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.borders import box_corners
from shelfscope.operators.contours import polygons_array
from shelfscope.sources.tables import POLY

# Default thresholds of the shelf search.
MIN_AREA = 3000.0      # a bar's border must enclose more than this many square pixels
MIN_RATIO = 1.3        # and be flatter than this width-to-height ratio
MIN_BARS = 4           # a usable shelf shows at least this many bars
HEADER_BARS = 5        # with this many bars, the shelf starts below the top bar

BOXES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("contour_id", T.IntegerType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("corners", POLY),
])


def _fit_batches(batches):
    for batch in batches:
        pts_col = batch.column("points")
        offsets = pts_col.offsets.to_numpy()
        xs = pts_col.values.field("x").to_numpy(zero_copy_only=False)
        ys = pts_col.values.field("y").to_numpy(zero_copy_only=False)
        boxes = []
        for k in range(len(batch)):
            lo, hi = offsets[k], offsets[k + 1]
            pts = np.stack([xs[lo:hi], ys[lo:hi]], axis=1)
            boxes.append(box_corners(pts).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_id"), batch.column("contour_id"), batch.column("area"),
             polygons_array(boxes)], names=BOXES_SCHEMA.fieldNames())


def fit_boxes(areas: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Borders with ``area > min_area`` and their smallest enclosing rotated rectangle.

    The area filter runs first, as a plain Spark filter, so only the few large
    borders reach the Arrow job that fits the rectangles. ``corners`` start at
    the corner with the largest y (smallest x on ties) and go clockwise on screen,
    each coordinate truncated toward zero.
    """
    big = areas.filter(F.col("area") > F.lit(float(min_area)))
    return big.select("file_id", "contour_id", "area", "points").mapInArrow(_fit_batches, BOXES_SCHEMA)


def diagonal_ratio(corners: str = "corners"):
    """|c0.x - c2.x| / |c0.y - c2.y| of a box, NULL for a level diagonal."""
    c0, c2 = F.col(corners)[0], F.col(corners)[2]
    return F.try_divide(F.abs(c0["x"] - c2["x"]).cast("double"),
                        F.abs(c0["y"] - c2["y"]).cast("double"))


def select_bars(boxes: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Keep flat boxes (diagonal ratio strictly above ``min_ratio``) as shelf bars."""
    return (boxes.withColumn("ratio", diagonal_ratio())
            .filter(F.col("ratio") > F.lit(float(min_ratio))))


def bar_summary(bars: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per photo: bar count and the flattest, highest and lowest bar.

    One hash aggregation with partial aggregation before the shuffle; every
    tie goes to the lowest contour_id through the struct ordering keys.
    """
    keys = ["file_id"] + list(group or [])
    top_y = F.array_min(F.transform(F.col("corners"), lambda c: c["y"]))
    bar = F.struct(F.col("contour_id"), F.col("corners"))
    cid = F.col("contour_id")
    return (bars.withColumn("top_y", top_y)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_bars"),
                 F.max_by(bar, F.struct(F.col("ratio"), -cid)).alias("flattest"),
                 F.min_by(bar, F.struct(F.col("top_y"), cid)).alias("top"),
                 F.max_by(bar, F.struct(F.col("top_y"), -cid)).alias("bottom")))


def key_bars(summary: DataFrame) -> DataFrame:
    return summary.select("file_id", "n_bars",
                          F.col("flattest.contour_id").alias("flattest_id"),
                          F.col("top.contour_id").alias("top_id"),
                          F.col("bottom.contour_id").alias("bottom_id"))


def _sorted(bar: str, axis: str):
    return F.array_sort(F.transform(F.col(f"{bar}.corners"), lambda c: c[axis]))


def _half(a, b):
    """Floor of (a + b) / 2, also for negative sums."""
    return F.floor((a + b).cast("double") / 2).cast("int")


def shelf_regions(summary: DataFrame, header_bars: int = HEADER_BARS,
                  group: list[str] | None = None) -> DataFrame:
    """The shelf rectangle (x1, x2, y1, y2) from the flattest, top and bottom bars.

    x1, x2 are the midpoints of the flattest bar's left and right corner pairs;
    y2 is the bottom bar's lower edge; y1 is the top bar's lower edge when the
    photo has ``header_bars`` or more bars, else about its middle.
    """
    xs, top_ys, bot_ys = _sorted("flattest", "x"), _sorted("top", "y"), _sorted("bottom", "y")
    y1 = F.when(F.col("n_bars") >= header_bars, _half(top_ys[2], top_ys[3])).otherwise(
        _half(top_ys[0], top_ys[2]))
    keys = ["file_id"] + list(group or [])
    return summary.select(*keys, "n_bars",
                          _half(xs[0], xs[1]).alias("x1"), _half(xs[2], xs[3]).alias("x2"),
                          y1.alias("y1"), _half(bot_ys[2], bot_ys[3]).alias("y2"))


def verdicts_from_boxes(photos: DataFrame, boxes: DataFrame, qr: DataFrame,
                        min_area: float = MIN_AREA, min_ratio: float = MIN_RATIO,
                        min_bars: int = MIN_BARS, header_bars: int = HEADER_BARS) -> DataFrame:
    """Verdicts from already fitted boxes (``file_id, contour_id, area, corners``).

    Runs the shelf rules alone: area and ratio tests, bar summary, rectangle
    and flag. Useful when shapes come from another detector or from geometry.
    """
    large = boxes.filter(F.col("area") > F.lit(float(min_area)))
    regions = shelf_regions(bar_summary(select_bars(large, min_ratio)), header_bars)
    return classify_photos(photos, regions, qr, min_bars)


def classify_photos(photos: DataFrame, regions: DataFrame, qr: DataFrame,
                    min_bars: int = MIN_BARS, group: list[str] | None = None) -> DataFrame:
    """Flag 2 for a QR code, 3 without bars, 1 with ``min_bars`` or more bars, else 3.

    One row per photo (``file_id, readable``). Coordinates come with flags 1
    and 3 when bars exist, NULL for flag 2 and for photos without bars.
    """
    keys = ["file_id"] + list(group or [])
    joined = (photos.select(*keys, "readable")
              .join(regions, keys, "left")
              .join(qr.select("file_id", "has_qr"), "file_id", "left"))
    has_qr = F.coalesce(F.col("has_qr"), F.lit(False))
    n = F.coalesce(F.col("n_bars"), F.lit(0).cast("long"))
    flag = (F.when(has_qr, 2).when(n == 0, 3).when(n >= min_bars, 1).otherwise(3)).cast("int")

    def coord(c):
        return F.when(~has_qr, F.col(c)).cast("int").alias(c)

    return joined.select(*keys, "readable", flag.alias("flag"), n.alias("n_bars"),
                         coord("x1"), coord("x2"), coord("y1"), coord("y2"))
