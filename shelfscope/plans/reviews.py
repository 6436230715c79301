"""Jobs that compare the audit with human reviews, and tune it against them."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators import causes, contours, masks, qr, shelves, vacancy
from shelfscope.plans import audit, audit_table
from shelfscope.session import materialize
from shelfscope.sources import tables
from shelfscope.sources.photos import pick_files


def _known_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews with a flag whose file is stored (every review counts)."""
    ids = tables.photo_files(spark, base, with_pixels=False).select("file_id")
    return (tables.reviews(spark, base).filter(F.col("flag").isNotNull())
            .join(ids, "file_id", "left_semi"))


def _estimates(spark: SparkSession, base: str) -> DataFrame:
    """Reviews of usable photos that estimate the vacancy."""
    return tables.reviews(spark, base).filter((F.col("flag") == 1) & F.col("vacancy_pct").isNotNull())


def _audit_reviewed(spark: SparkSession, base: str, reviews: DataFrame) -> DataFrame:
    """The audit of the photos that ``reviews`` name, from the shared table if it is complete; no other photo is decoded."""
    stored = audit_table.photo_audits(spark, base, only_if_complete=True)
    if stored is not None:
        return stored.join(reviews.select("file_id").distinct(), "file_id", "left_semi")
    return audit.audit_files(pick_files(tables.photo_files(spark, base), reviews))


def review_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Cross-tabulation of reviewer flags against audit flags, with row shares."""
    pairs = _known_reviews(spark, base).select("file_id", F.col("flag").alias("review_flag"))
    audits = _audit_reviewed(spark, base, pairs).select("file_id", F.col("flag").alias("audit_flag"))
    counts = pairs.join(audits, "file_id").groupBy("review_flag", "audit_flag").agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("review_flag"))
    return counts.select("review_flag", "audit_flag", "n", (F.col("n") / total).alias("share"))


def vacancy_error_vs_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer: count, mean absolute error and bias of the audit's vacancy rate."""
    revs = _estimates(spark, base)
    audits = (_audit_reviewed(spark, base, revs)
              .filter((F.col("flag") == 1) & F.col("vacancy_rate").isNotNull())
              .select("file_id", "vacancy_rate"))
    e = F.col("vacancy_rate") - F.col("vacancy_pct") / 100.0
    return (revs.join(audits, "file_id").groupBy("reviewer")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias")))


def conflicting_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Files whose reviews carry two or more distinct flags."""
    per_file = tables.reviews(spark, base).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.array_sort(F.collect_set("flag")).alias("flags"),
        F.array_sort(F.collect_set("reviewer")).alias("reviewers"))
    return per_file.filter(F.size("flags") >= 2).select("file_id", "n_reviews", "flags", "reviewers")


def review_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Reviews and reviewed files per reason code, zero where none."""
    counts = (tables.reviews(spark, base).filter(F.col("reason_code").isNotNull())
              .groupBy("reason_code").agg(F.count(F.lit(1)).alias("n_reviews"),
                                          F.count_distinct("file_id").alias("n_files")))
    codes = tables.reason_codes(spark, base).select("reason_code", "label")
    return codes.join(counts, "reason_code", "left").select(
        "reason_code", "label", F.coalesce("n_reviews", F.lit(0).cast("long")).alias("n_reviews"),
        F.coalesce("n_files", F.lit(0).cast("long")).alias("n_files"))


GRID_MIN_BARS = (3, 4, 5)
GRID_MIN_RATIO = (1.3, 2.0, 4.0)
GRID_MIN_AREA = (2000.0, 3000.0, 5000.0)


def threshold_grid_search(spark: SparkSession, base: str, min_bars=GRID_MIN_BARS,
                          min_ratio=GRID_MIN_RATIO, min_area=GRID_MIN_AREA) -> DataFrame:
    """Agreement with reviewers for every combination of the bar thresholds.

    The pixel pass, tracing and box fitting run once (at the smallest area
    threshold); each box row is then copied to the combinations it passes
    with ``explode`` over a literal array, and the per-photo bar summary,
    rectangle and flag are computed for all combinations in one aggregation.
    """
    revs = _known_reviews(spark, base).select("file_id", F.col("flag").alias("review_flag"))
    search = audit.shelf_search(pick_files(tables.photo_files(spark, base), revs))
    boxes = materialize(shelves.fit_boxes(search.borders, min(min_area)).withColumn(
        "ratio", shelves.diagonal_ratio()))
    grid = F.array(*[F.struct(F.lit(b).alias("min_bars"), F.lit(float(r)).alias("min_ratio"),
                              F.lit(float(a)).alias("min_area"))
                     for b in min_bars for r in min_ratio for a in min_area])
    keys = ["min_bars", "min_ratio", "min_area"]
    bars = (boxes.withColumn("g", F.explode(grid)).select("*", "g.*").drop("g")
            .filter((F.col("area") > F.col("min_area")) & (F.col("ratio") > F.col("min_ratio"))))
    regions = shelves.shelf_regions(shelves.bar_summary(bars, keys), group=keys)
    photos = search.photos.withColumn("g", F.explode(grid)).select("*", "g.*").drop("g")
    joined = (photos.join(regions, ["file_id"] + keys, "left")
              .join(search.qr, "file_id", "left"))
    n = F.coalesce(F.col("n_bars"), F.lit(0).cast("long"))
    flag = (F.when(F.coalesce(F.col("has_qr"), F.lit(False)), 2).when(n == 0, 3)
            .when(n >= F.col("min_bars"), 1).otherwise(3))
    flags = joined.select("file_id", *keys, flag.alias("flag"))
    scored = revs.join(flags, "file_id")
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("flag") == F.col("review_flag"), 1)).alias("agree"))
            .select(F.col("min_bars").cast("int"), "min_ratio", "min_area", "n", "agree",
                    (F.col("agree") / F.col("n")).alias("accuracy")))


EDGE_CONTRAST = ("range", "close", "none")
EDGE_LOW = (25, 50)
EDGE_HIGH = (128, 255)


def edge_settings_search(spark: SparkSession, base: str, contrast=EDGE_CONTRAST, low=EDGE_LOW,
                         high=EDGE_HIGH) -> DataFrame:
    """Error of the vacancy against reviewers' estimates for every setting of the edge step.

    The shelf search runs once, over the photos with estimates. One more pass
    over the usable ones measures their products for all settings.
    """
    settings = list(itertools.product(contrast, low, high))
    listed = spark.createDataFrame([(k, *s) for k, s in enumerate(settings)],
                                   "setting long, contrast string, low int, high int")
    revs = _estimates(spark, base).select("file_id", "vacancy_pct")
    files = pick_files(tables.photo_files(spark, base), revs)
    usable = materialize(audit.verdicts_of(audit.shelf_search(files)).where("flag = 1 AND x1 != x2 AND y1 != y2"))
    products = vacancy.measure_products(files, usable, [vacancy.EdgeSetting(*s) for s in settings])
    rates = materialize(products.join(usable, "file_id").select(
        "file_id", "setting", "edge_pixels", (1 - vacancy.stock() / vacancy.shelf_size()).alias("vacancy_rate")))
    pixels = rates.groupBy("setting").agg(F.sum("edge_pixels").alias("edge_pixels"))
    gap = F.abs(F.col("vacancy_rate") - F.col("vacancy_pct") / 100)
    errors = revs.join(rates, "file_id").groupBy("setting").agg(F.count(F.lit(1)).alias("n"), F.avg(gap).alias("mae"))
    none = F.lit(0).cast("long")
    return (listed.join(errors, "setting", "left").join(pixels, "setting", "left")
            .select("contrast", "low", "high", F.coalesce("n", none).alias("n"), "mae",
                    F.coalesce("edge_pixels", none).alias("edge_pixels")))


def calibrate_fill_factor(spark: SparkSession, base: str, fill: float = 0.75) -> DataFrame:
    """Least-squares fill factor against reviewers' vacancy estimates.

    With r the raw product area share and v the reviewers' mean vacancy per
    file, f = sum(r (1 - v)) / sum(r^2); the residual sum of squares expands
    into the same single aggregation.
    """
    estimates = _estimates(spark, base)
    audits = (_audit_reviewed(spark, base, estimates)
              .filter((F.col("flag") == 1) & (F.col("total_area") > 0))
              .select("file_id", ((F.col("stocked_area") / fill) / F.col("total_area")).alias("r")))
    v = estimates.groupBy("file_id").agg(F.avg(F.col("vacancy_pct") / 100.0).alias("v"))
    rows = audits.join(v, "file_id")
    sums = rows.agg(F.count(F.lit(1)).alias("n_files"),
                    F.sum(F.col("r") * (1 - F.col("v"))).alias("s_rv"),
                    F.sum(F.col("r") * F.col("r")).alias("s_rr"),
                    F.sum((1 - F.col("v")) * (1 - F.col("v"))).alias("s_vv"))
    f = F.try_divide(F.col("s_rv"), F.when(F.col("s_rr") != 0, F.col("s_rr")))
    rss = F.col("s_vv") - 2 * f * F.col("s_rv") + f * f * F.col("s_rr")
    return sums.select(f.alias("fill_factor"), F.col("n_files").cast("long"),
                       F.sqrt(F.greatest(rss, F.lit(0.0)) / F.col("n_files")).alias("rmse"))


def sample_for_review(spark: SparkSession, base: str, fraction: float = 0.05, seed: int | None = None,
                      buckets: int = 1024) -> DataFrame:
    """Uniform sample without replacement of k = max(1, round(m * fraction)) files per flag.

    Each file draws a random key; the k smallest keys of a flag are chosen.
    Keys are bucketed and counted per (flag, bucket) first, so only the one
    bucket where the k-th key falls needs an ordering, and that bucket holds
    about m / ``buckets`` rows; whole buckets below it are taken outright.
    """
    audits = materialize(audit_table.photo_audits(spark, base).select("file_id", "flag", "readable")
                         .withColumn("_key", F.rand(seed)))
    audits = audits.withColumn("_bucket", F.least(F.floor(F.col("_key") * buckets).cast("int"),
                                                   F.lit(buckets - 1)))
    hist = audits.groupBy("flag", "_bucket").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("flag").orderBy("_bucket")
    hist = (hist.withColumn("_after", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("m", F.sum("c").over(Window.partitionBy("flag")))
            .withColumn("k", F.greatest(F.lit(1), F.round(F.col("m") * fraction)).cast("long")))
    hist = hist.withColumn("_before", F.col("_after") - F.col("c"))
    plan = hist.select("flag", "_bucket", "k", "_before", "_after")
    # At most three flags times ``buckets`` rows, whatever the data size.
    tagged = audits.join(F.broadcast(plan), ["flag", "_bucket"])
    whole = tagged.filter(F.col("_after") <= F.col("k"))
    edge = tagged.filter((F.col("_before") < F.col("k")) & (F.col("_after") > F.col("k")))
    edge = edge.withColumn("_r", F.row_number().over(Window.partitionBy("flag", "_bucket").orderBy("_key", "file_id")))
    edge = edge.filter(F.col("_before") + F.col("_r") <= F.col("k"))
    cols = ["file_id", "flag", "readable"]
    return whole.select(*cols).unionByName(edge.select(*cols))



def review_majority_reason(spark: SparkSession, base: str) -> DataFrame:
    """Per file: the reason code most abnormal-flag reviews give (ties: lowest code)."""
    revs = tables.reviews(spark, base).filter((F.col("flag") == 3) & F.col("reason_code").isNotNull())
    counts = revs.groupBy("file_id", "reason_code").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("file_id").agg(
        F.max_by("reason_code", F.struct(F.col("n"), -F.col("reason_code"))).alias("review_reason_code"))


def abnormal_measures(files: DataFrame) -> DataFrame:
    """Verdict plus light, orange and QR-marker measures per photo, from one pixel pass."""
    search = audit.shelf_search(files)
    verdicts = audit.verdicts_of(search)
    light = masks.feature_photos(search.features, with_light=True).select(
        "file_id", "height", "width", "mean_v", "glare_share")
    orange = masks.lit_pixel_counts(search.photos, search.runs).select(
        "file_id", F.col("lit_share").alias("orange_share"))
    markers = qr.finder_markers(qr.finder_hits(search.features)).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("qr_markers"))
    return (verdicts.join(light, "file_id", "left").join(orange, "file_id", "left")
            .join(markers, "file_id", "left").join(search.qr, "file_id", "left")
            .withColumn("qr_markers", F.coalesce("qr_markers", F.lit(0).cast("long")))
            .withColumn("orange_share", F.coalesce("orange_share", F.lit(0.0)))
            .withColumn("has_qr", F.coalesce("has_qr", F.lit(False))))


def classify_abnormal_cause(spark: SparkSession, base: str) -> DataFrame:
    """Each abnormal photo with its likely cause and the reviewers' majority reason.

    The measures come from the audit's own pixel pass (brightness, glare,
    orange share, square QR markers), so no photo is decoded again. The nine-row
    reason table is fixed in size and is broadcast.
    """
    found = causes.abnormal_causes(abnormal_measures(tables.photo_files(spark, base)))
    labels = F.broadcast(tables.reason_codes(spark, base).select("reason_code", "label"))
    review = review_majority_reason(spark, base)
    out = (found.join(labels, "reason_code", "left")
           .join(review, "file_id", "left")
           .join(labels.select(F.col("reason_code").alias("review_reason_code"),
                               F.col("label").alias("review_cause")), "review_reason_code", "left"))
    return out.select("file_id", "readable", "n_bars", "mean_v", "glare_share", "orange_share",
                      "qr_markers", "reason_code", F.col("label").alias("cause"),
                      "review_reason_code", "review_cause")


def abnormal_cause_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How often the automatic cause of an abnormal photo matches the reviewers' reason.

    One row per (cause, review_cause) pair among abnormal photos that
    reviewers gave a reason for, with the count and its share of the cause's
    reviewed photos; the basis for tuning the cause thresholds.
    """
    rows = classify_abnormal_cause(spark, base).filter(F.col("review_reason_code").isNotNull())
    counts = rows.groupBy("reason_code", "cause", "review_reason_code", "review_cause").agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("reason_code"))
    return counts.select("reason_code", "cause", "review_reason_code", "review_cause", "n",
                         (F.col("n") / total).alias("share"),
                         (F.col("reason_code") == F.col("review_reason_code")).alias("agrees"))


# Reference SQL (DuckDB) for the review jobs SQL can state exactly.
CONFLICTING_REVIEWS_SQL = """
SELECT file_id, CAST(count(*) AS BIGINT) AS n_reviews,
       list_sort(list_distinct(list(flag))) AS flags,
       list_sort(list_distinct(list(reviewer))) AS reviewers
FROM photo_reviews
GROUP BY file_id
HAVING count(DISTINCT flag) >= 2
"""

REVIEW_REASON_COUNTS_SQL = """
SELECT rc.reason_code, rc.label,
       CAST(count(r.review_id) AS BIGINT) AS n_reviews,
       CAST(count(DISTINCT r.file_id) AS BIGINT) AS n_files
FROM reason_codes rc LEFT JOIN photo_reviews r ON r.reason_code = rc.reason_code
GROUP BY rc.reason_code, rc.label
"""
