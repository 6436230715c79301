"""The photo audit: every stored photo to one verdict row with vacancy measures.

Plan:

1. One fused pixel pass (``photo_features``) emits, per photo, its size and
   readable flag, the runs of orange pixels and the QR finder hits. The small
   result is materialized so the pixels are decoded once for the shelf search.
2. Orange runs are partitioned by file_id once; dilation, border tracing,
   areas, box fitting, bar selection and the per-photo bar summary all reuse
   that partitioning.
3. Verdicts (flag and rectangle) are materialized; the flag 1 rectangles are
   joined to the pixels (broadcast when their count is below a bound) for the
   edge pass, which finds edges, product blobs and their areas photo by photo
   and emits one row each, so nothing is shuffled after it but these rows.
4. Measures are left-joined back so every photo_files row has one audit row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.pixels import ORANGE_HI, ORANGE_LO
from shelfscope.operators import contours, masks, shelves, vacancy
from shelfscope.operators.qr import finder_hits, screen_qr
from shelfscope.session import materialize
from shelfscope.sources import tables

AUDIT_COLUMNS = ["file_id", "readable", "flag", "n_bars", "x1", "x2", "y1", "y2",
                 "total_area", "stocked_area", "vacancy_rate"]


@dataclass(frozen=True)
class Thresholds:
    """Parameters of the audit; the defaults are the shelf search's own.

    ``median``, ``contrast``, ``edge_low`` and ``edge_high`` set the edge step
    (see ``vacancy.EdgeSetting``).
    """
    lo: tuple = ORANGE_LO
    hi: tuple = ORANGE_HI
    min_area: float = shelves.MIN_AREA
    min_ratio: float = shelves.MIN_RATIO
    min_bars: int = shelves.MIN_BARS
    header_bars: int = shelves.HEADER_BARS
    fill: float = vacancy.FILL
    dark: int = 128
    holes: str = "add"
    median: int = 3
    contrast: str = "range"
    edge_low: float = 50
    edge_high: float = 255


@dataclass
class ShelfSearch:
    """Intermediate tables of the shelf search, for queries that expose them."""
    features: DataFrame
    photos: DataFrame
    runs: DataFrame
    dilated: DataFrame
    borders: DataFrame
    boxes: DataFrame
    bars: DataFrame
    summary: DataFrame
    regions: DataFrame
    qr: DataFrame


def shelf_search(files: DataFrame, t: Thresholds = Thresholds(), qr: DataFrame | None = None,
                 frames: int = 1) -> ShelfSearch:
    """Everything up to the verdict, built lazily over one materialized pixel pass.

    ``qr`` (``file_id, has_qr``) takes the place of the search for QR markers.
    ``frames`` tells how many rows of ``files`` each stored photo gives (see ``masks.by_photo``).
    """
    features = materialize(masks.photo_features(files, t.lo, t.hi, t.dark, want_finder=qr is None))
    photos = masks.feature_photos(features)
    runs = masks.by_photo(masks.feature_runs(features), frames)
    dilated = masks.dilate_mask(runs)
    borders = contours.contour_area(contours.extract_contours(dilated))
    boxes = shelves.fit_boxes(borders, t.min_area)
    bars = shelves.select_bars(boxes, t.min_ratio)
    summary = shelves.bar_summary(bars)
    regions = shelves.shelf_regions(summary, t.header_bars)
    has_qr = screen_qr(photos, finder_hits(features, frames)) if qr is None else qr
    return ShelfSearch(features, photos, runs, dilated, borders, boxes, bars, summary, regions, has_qr)


def verdicts_of(search: ShelfSearch, t: Thresholds = Thresholds()) -> DataFrame:
    return shelves.classify_photos(search.photos, search.regions, search.qr, t.min_bars)


def audit_files(files: DataFrame, t: Thresholds = Thresholds(), qr: DataFrame | None = None, frames: int = 1,
                usable_files: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Audit each row of a photo_files-shaped DataFrame; one output row per row.

    ``qr`` (``file_id, has_qr``) passes on what a real code reader found.
    Only usable photos are read a second time. Where ``files`` are costly to make,
    ``usable_files`` makes them again for the verdicts that it is given.
    """
    search = shelf_search(files, t, qr, frames)
    verdicts = materialize(verdicts_of(search, t))
    edge = vacancy.EdgeSetting(t.contrast, t.edge_low, t.edge_high)
    if usable_files:
        files = usable_files(verdicts.where("flag = 1"))
    products = vacancy.measure_products(files, verdicts, [edge], t.median)
    return vacancy.vacancy_rate(verdicts, vacancy.stocked_area(verdicts, products, t.fill, t.holes)).select(*AUDIT_COLUMNS)


def audit_photos(spark: SparkSession, base: str, t: Thresholds = Thresholds()) -> DataFrame:
    """Audit every stored photo under folder ``base``."""
    return audit_files(tables.photo_files(spark, base), t)


MESSAGES = {
    1: "usable shelf photo",
    2: "shelf QR code",
    3: ("abnormal photo; possible causes: partial shelf, glare, darkness, low resolution, "
        "not a shelf, obstruction, unreadable QR code"),
}


def report_rows(audits: DataFrame) -> DataFrame:
    """Verdict message and two-decimal vacancy rate (half up) per photo."""
    message = (F.when(F.col("flag") == 1, MESSAGES[1]).when(F.col("flag") == 2, MESSAGES[2])
               .otherwise(MESSAGES[3]))
    rounded = F.floor(F.col("vacancy_rate") * 100 + 0.5) / 100
    rate_text = F.when(F.col("vacancy_rate").isNotNull(), F.format_string("%.2f", rounded))
    # A rate that rounds to zero from below prints without a sign.
    rate_text = F.regexp_replace(rate_text, "^-0\\.00$", "0.00")
    return audits.select("file_id", "flag", message.alias("message"), "total_area", "stocked_area",
                         rate_text.alias("rate_text"))


def write_report(audits: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write the report rows to folder ``path`` in format ``fmt``, replacing earlier output."""
    rows = report_rows(audits)
    rows.write.mode("overwrite").format(fmt).save(path)
    return rows
