"""QR screen: find the three square finder markers of a QR code.

The scanline test (dark/light runs in proportion 1:1:3:1:1) runs in the fused
pixel pass; hits on neighbouring rows are then linked into markers photo by
photo, and the markers counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.pixels import connected
from shelfscope.operators.masks import FINDER, by_photo


def finder_hits(features: DataFrame, frames: int = 1) -> DataFrame:
    """Scanline hits, partitioned by photo so the stacking of hits spreads over tasks."""
    return by_photo(features.filter(F.col("kind") == FINDER).select("file_id", "y", "cx", "u"), frames)


def hit_links(y: np.ndarray, cx: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of hits on neighbouring rows that are each other's nearest, at most the smaller ``u`` apart.

    A hit has one partner above and one below at most, so however many hits a row
    has, links only ever form columns. The hits must be in order of ``y``, then ``cx``.
    """
    stride = float(np.ptp(cx) + 2 * u.max(initial=0) + 1)
    place = (y - y.min(initial=0)) * stride + (cx - cx.min(initial=0))
    first = np.searchsorted(place, place + stride - u)
    count = np.searchsorted(place, place + stride + u, side="right") - first
    a = np.repeat(np.arange(len(y)), count)
    b = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    near = np.abs(cx[a] - cx[b]) <= u[b]
    a, b = a[near], b[near]
    gap = np.abs(cx[a] - cx[b]) + 1e-6 * (cx[a] < cx[b])          # of two at the same distance, one side
    least_a, least_b = np.full((2, len(y)), np.inf)
    np.minimum.at(least_a, a, gap)
    np.minimum.at(least_b, b, gap)
    nearest = (gap == least_a[a]) & (gap == least_b[b])
    return a[nearest], b[nearest]


def _stack_group(table: pa.Table) -> pa.Table:
    table = table.sort_by([("y", "ascending"), ("cx", "ascending")])
    y, cx, u = (table.column(c).to_numpy() for c in ("y", "cx", "u"))
    return table.append_column("part", pa.array(connected(len(y), *hit_links(y, cx, u))))


def finder_markers(hits: DataFrame) -> DataFrame:
    """Stack scanline hits into markers and keep the square ones.

    A marker is a set of hits on consecutive rows whose centres lie within u
    of each other. Hits are linked from row to row, so texture beside, above or
    below a marker never joins it to another one. Each photo's hits go to one
    grouped Arrow call; they are bounded by the frame size.
    """
    stacked = hits.select("file_id", "y", "cx", "u").groupBy("file_id").applyInArrow(
        _stack_group, "file_id long, y int, cx double, u double, part long")
    markers = stacked.groupBy("file_id", "part").agg(
        F.count_distinct("y").alias("rows"), F.avg("u").alias("u"), F.avg("cx").alias("cx"), F.min("y").alias("y_top"))
    return markers.filter((F.col("rows") >= 2 * F.col("u")) & (F.col("rows") <= 4 * F.col("u")))


def screen_qr(photos: DataFrame, hits: DataFrame, min_markers: int = 3) -> DataFrame:
    """``has_qr`` per photo: at least ``min_markers`` square finder markers.

    One row per photo; unreadable photos and photos without hits get false.
    """
    counted = finder_markers(hits).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_markers"))
    return (photos.select("file_id").join(counted, "file_id", "left")
            .select("file_id", F.coalesce(F.col("n_markers") >= min_markers, F.lit(False)).alias("has_qr")))
