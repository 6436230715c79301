"""Photo-level jobs: each takes a session and the folder holding the tables.

Every job reads ``photo_files`` under ``base`` and exposes one stage of the
audit (or the whole audit) as a DataFrame, so each stage can be run, inspected
and tested on the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import annotate as annotate_op
from shelfscope.operators import contours, masks, qr, shelves, vacancy
from shelfscope.plans import audit, audit_table
from shelfscope.session import materialize, output_dir, ship_package
from shelfscope.sources import photos as photo_source
from shelfscope.sources import tables

RUNS = masks.RUN_COLUMNS
SIDEWAYS = (90, 270)             # quarter turns, in degrees clockwise


def _files(spark: SparkSession, base: str) -> DataFrame:
    return tables.photo_files(spark, base)


def _orange_runs(spark: SparkSession, base: str) -> DataFrame:
    return masks.by_photo(masks.segment_colour(_files(spark, base)))


def scan_photos(spark: SparkSession, base: str) -> DataFrame:
    """Every stored file as a row with size, readable flag and BGR pixels."""
    return photo_source.scan_photos(spark, base)


def validate_photo_files(spark: SparkSession, base: str) -> DataFrame:
    """Decodability, channel layout and byte length of every stored file.

    The checks, and the files whose status is not ok, are also written to the
    job's output folder (``checks`` and ``quarantine``).
    """
    checks = photo_source.validate_photo_files(tables.photo_files(spark, base))
    out = output_dir(spark, "photo_file_checks", base)
    if out:
        checks = materialize(checks)
        photo_source.write_file_checks(checks, out)
    return checks


def segment_colour(spark: SparkSession, base: str) -> DataFrame:
    """Runs of orange shelf-bar pixels per photo."""
    return masks.segment_colour(_files(spark, base)).select(*RUNS)


def orange_pixel_count(spark: SparkSession, base: str) -> DataFrame:
    """Orange pixels per readable photo and their share of the frame."""
    features = masks.photo_features(_files(spark, base), want_finder=False)
    features = materialize(features)
    return masks.lit_pixel_counts(masks.feature_photos(features), masks.feature_runs(features))


def dilate_mask(spark: SparkSession, base: str) -> DataFrame:
    """The orange mask dilated once with the 6x3 rectangle."""
    return masks.dilate_mask(_orange_runs(spark, base))


def erode_mask(spark: SparkSession, base: str) -> DataFrame:
    """The dilated orange mask eroded with the 6x1 rectangle."""
    return masks.erode_mask(masks.dilate_mask(_orange_runs(spark, base)))


def product_mask(spark: SparkSession, base: str) -> DataFrame:
    """The blob-making chain (dilate, erode, dilate three times) on the orange mask."""
    return masks.product_mask(_orange_runs(spark, base))


def extract_contours(spark: SparkSession, base: str) -> DataFrame:
    """Outer and hole borders of the dilated orange mask."""
    return contours.extract_contours(masks.dilate_mask(_orange_runs(spark, base)))


def contour_area(spark: SparkSession, base: str) -> DataFrame:
    """Each border of the dilated orange mask with its polygon area."""
    borders = contours.contour_area(contours.extract_contours(masks.dilate_mask(_orange_runs(spark, base))))
    return borders.select("file_id", "contour_id", "is_hole", "area")


def label_blobs(spark: SparkSession, base: str) -> DataFrame:
    """Connected blobs of the dilated orange mask with size and bounding box."""
    return contours.label_blobs(masks.dilate_mask(_orange_runs(spark, base)))


def _search(spark: SparkSession, base: str) -> audit.ShelfSearch:
    return audit.shelf_search(_files(spark, base))


def fit_boxes(spark: SparkSession, base: str) -> DataFrame:
    """Large borders with their minimum-area rectangle corners."""
    return _search(spark, base).boxes


def select_bars(spark: SparkSession, base: str) -> DataFrame:
    """Boxes flat enough to be shelf bars, with their diagonal ratio."""
    return _search(spark, base).bars


def key_bars(spark: SparkSession, base: str) -> DataFrame:
    """Per photo: bar count and the flattest, highest and lowest bar ids."""
    return shelves.key_bars(_search(spark, base).summary)


def shelf_regions(spark: SparkSession, base: str) -> DataFrame:
    """Per photo with bars: the shelf rectangle."""
    return _search(spark, base).regions


def screen_qr(spark: SparkSession, base: str) -> DataFrame:
    """Per photo: whether three square QR finder markers are visible."""
    features = materialize(masks.photo_features(_files(spark, base), want_runs=False))
    return qr.screen_qr(masks.feature_photos(features), qr.finder_hits(features))


def classify_photos(spark: SparkSession, base: str) -> DataFrame:
    """Flag and shelf rectangle of every stored photo."""
    return audit.verdicts_of(_search(spark, base))


def _verdicts(spark: SparkSession, base: str) -> DataFrame:
    return materialize(audit.verdicts_of(_search(spark, base)))


def mask_to_region(spark: SparkSession, base: str) -> DataFrame:
    """Pixels of each usable photo, blacked out outside its shelf."""
    return vacancy.mask_to_region(_files(spark, base), _verdicts(spark, base))


def extract_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge runs of each usable photo's masked shelf."""
    return vacancy.extract_edges(_files(spark, base), _verdicts(spark, base))


def _products(spark: SparkSession, base: str):
    verdicts = _verdicts(spark, base)
    return verdicts, vacancy.measure_products(_files(spark, base), verdicts)


def stocked_area(spark: SparkSession, base: str) -> DataFrame:
    """0.75 times the product border areas of each usable photo."""
    verdicts, products = _products(spark, base)
    return vacancy.stocked_area(verdicts, products)


def count_products(spark: SparkSession, base: str) -> DataFrame:
    """Product blobs and holes inside each usable shelf."""
    verdicts, products = _products(spark, base)
    return vacancy.count_products(verdicts, products)


def vacancy_rate(spark: SparkSession, base: str) -> DataFrame:
    """Shelf area, stocked area and empty share of every photo (NULL unless usable)."""
    verdicts, products = _products(spark, base)
    rates = vacancy.vacancy_rate(verdicts, vacancy.stocked_area(verdicts, products))
    return rates.select("file_id", "flag", "x1", "x2", "y1", "y2", "total_area", "stocked_area",
                        "vacancy_rate")


def stocked_area_net_of_holes(spark: SparkSession, base: str) -> DataFrame:
    """Vacancy of usable photos with hole areas subtracted from stock."""
    verdicts, products = _products(spark, base)
    rates = vacancy.vacancy_rate(verdicts, vacancy.stocked_area(verdicts, products, holes="subtract"))
    return rates.filter(F.col("flag") == 1).select("file_id", "total_area", "stocked_area", "vacancy_rate")


def annotate(spark: SparkSession, base: str) -> DataFrame:
    """Outlines drawn for reviewers: bars and shelf in red, product blobs in green."""
    search = _search(spark, base)
    verdicts = materialize(audit.verdicts_of(search))
    borders = vacancy.product_borders(_files(spark, base), verdicts)
    return annotate_op.annotate(verdicts, search.bars, borders)


def audit_photos(spark: SparkSession, base: str) -> DataFrame:
    """The full audit of every stored photo, kept in the shared audit table."""
    return audit_table.photo_audits(spark, base)


def audit_image_folder(spark: SparkSession, folder: str, id_pattern: str | None = None,
                       payloads: DataFrame | None = None) -> DataFrame:
    """The full audit of a folder of image files.

    ``payloads`` (``file_id, payload``) holds the texts a code reader found; a
    photo with any text is a QR code photo. Without it the photos are searched
    for QR markers. ``id_pattern`` is described at ``read_image_files``.
    """
    ship_package(spark)
    qr_found = None if payloads is None else payloads.groupBy("file_id").agg(
        F.coalesce(F.max(F.length("payload") > 0), F.lit(False)).alias("has_qr"))
    return audit.audit_files(photo_source.read_image_files(spark, folder, id_pattern), qr=qr_found)


def audit_sideways_photos(spark: SparkSession, base: str) -> DataFrame:
    """Abnormal photos that show a usable shelf once turned a quarter, with the turn in degrees clockwise."""
    files = _files(spark, base)
    found = _verdicts(spark, base).where("readable AND flag = 3")
    # Both turns go through one audit: a turned frame's id is its photo's number, a multiple of 360, plus the turn.
    # Sorted, so that a lost part gets the same numbers again.
    numbers = materialize(found.select("file_id").distinct().sortWithinPartitions("file_id")
                          .withColumn("number", F.monotonically_increasing_id() * 360))
    abnormal = vacancy.attach_regions(photo_source.pick_files(files, found), numbers).withColumn("file_id", F.col("number"))
    turn = F.col("file_id") % 360

    def turned(photos: DataFrame) -> DataFrame:
        return photo_source.turn_photos(photos, *SIDEWAYS).withColumn("file_id", F.col("file_id") + F.col("turn"))

    def turned_again(usable: DataFrame) -> DataFrame:
        return turned(photo_source.pick_files(abnormal, usable.select((F.col("file_id") - turn).alias("file_id"))))

    audits = audit.audit_files(turned(abnormal), frames=len(SIDEWAYS), usable_files=turned_again).where("flag = 1")
    return (audits.withColumns({"turn": turn.cast("int"), "number": F.col("file_id") - turn}).drop("file_id")
            .join(numbers, "number").select("file_id", "turn", "n_bars", "x1", "x2", "y1", "y2", "total_area",
                                            "stocked_area", "vacancy_rate"))


def write_report(spark: SparkSession, base: str) -> DataFrame:
    """Report rows of the audit, also written to the job's output folder."""
    audits = audit_table.photo_audits(spark, base)
    out = output_dir(spark, "audit_report", base)
    if out:
        return audit.write_report(audits, out)
    return audit.report_rows(audits)


def implausible_vacancy(spark: SparkSession, base: str) -> DataFrame:
    """Usable photos whose vacancy score is NULL or outside 0 to 1."""
    audits = audit_table.photo_audits(spark, base)
    rate = F.col("vacancy_rate")
    return (audits.filter((F.col("flag") == 1) & (rate.isNull() | (rate < 0) | (rate > 1)))
            .select("file_id", "total_area", "stocked_area", "vacancy_rate"))
