"""Upload-level jobs: cleaning, the upload audit, the shelf registry and reports.

Shared rules:

- Resent upload records are identical, so ``dropDuplicates(["upload_id"])``
  folds them; it aggregates map-side before its shuffle.
- Every file is audited once for all jobs (``audit_table``) and the small audit
  rows are joined to uploads on file_id; pixel bytes never meet the upload table.
- One shelf holds about a tenth of all uploads (assume up to a third). Per-shelf
  work is either a partial aggregation (``max_by``, ``count``, sketches), which
  combines map-side, or a window over pre-aggregated rows. Joins on shelf_id
  broadcast the registry behind a row-count check and otherwise rely on
  adaptive skew-join splitting of the upload side.
- Dates are UTC calendar dates computed from epoch microseconds, so results do
  not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators import sequences
from shelfscope.plans import audit, audit_table
from shelfscope.session import materialize, output_dir, path_exists
from shelfscope.sources import tables

DIM_BROADCAST_MAX_ROWS = 2_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def week_start(date_col: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date_col, ((F.dayofweek(date_col) + 5) % 7).cast("int"))


def clean_text(col: str) -> Column:
    """Trimmed (spaces and tabs) and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = DIM_BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a dimension table, broadcasting it only when its row count is within bound."""
    side = F.broadcast(dim) if dim.count() <= max_rows else dim
    return facts.join(side, on, how)


# ---------------------------------------------------------------- cleaning

INGEST_COLUMNS = ["upload_id", "shelf_id", "shop_id", "file_id", "uploaded_at", "received_at",
                  "device_norm", "source", "status", "shelf_known", "lag_seconds"]


def fits_schema(name: str) -> Column:
    cond = F.lit(True)
    for c in tables.REQUIRED[name]:
        cond = cond & F.col(c).isNotNull()
    return cond


def ingest(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned upload rows (all statuses) and rows rejected by the schema."""
    raw = tables.uploads(spark, base)
    rejected = raw.filter(~fits_schema("photo_uploads")).withColumn("status", F.lit("bad_record"))
    ups = raw.filter(fits_schema("photo_uploads")).dropDuplicates(["upload_id"])
    file_ids = tables.photo_files(spark, base, with_pixels=False).select(
        "file_id", F.lit(True).alias("_file_known"))
    shelf_ids = tables.crawls(spark, base).select("shelf_id").distinct().withColumn("_shelf_known", F.lit(True))
    joined = ups.join(file_ids, "file_id", "left")
    joined = join_dimension(joined, shelf_ids, "shelf_id", "left")
    status = (F.when(F.col("file_id").isNull(), "no_file")
              .when(F.col("_file_known").isNull(), "unknown_file").otherwise("ok"))
    device_norm = F.lower(F.regexp_replace(F.col("device"), r"\s+", ""))
    lag = F.expr("(unix_micros(received_at) - unix_micros(uploaded_at)) div 1000000")
    cleaned = joined.select(
        "upload_id", "shelf_id", "shop_id", "file_id", "uploaded_at", "received_at",
        device_norm.alias("device_norm"), "source", status.alias("status"),
        (F.col("shelf_id").isNotNull() & F.coalesce(F.col("_shelf_known"), F.lit(False))).alias("shelf_known"),
        F.when(F.col("uploaded_at").isNotNull(), lag).alias("lag_seconds"))
    return cleaned, rejected


def ingest_uploads(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned row per upload with status, registry check, device and lag.

    The rows are also written to the job's output folder: ok rows to
    ``clean``, the others (and schema rejects) to ``quarantine``.
    """
    cleaned, rejected = ingest(spark, base)
    out = output_dir(spark, "uploads", base)
    if out:
        kept = materialize(cleaned)
        kept.filter(F.col("status") == "ok").write.mode("overwrite").parquet(f"{out}/clean")
        bad = kept.filter(F.col("status") != "ok").select("upload_id", "status")
        bad = bad.unionByName(rejected.select("upload_id", "status"))
        bad.write.mode("overwrite").parquet(f"{out}/quarantine")
        return kept
    return cleaned


# ---------------------------------------------------------------- upload audit

UPLOAD_AUDIT_COLUMNS = ["upload_id", "shelf_id", "shop_id", "file_id", "uploaded_at", "received_at",
                        "upload_day", "readable", "flag", "n_bars", "x1", "x2", "y1", "y2",
                        "total_area", "stocked_area", "vacancy_rate"]


def audit_upload_rows(ups: DataFrame, audits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit rows for distinct uploads and the quarantined uploads with reasons.

    ``ups`` are upload rows (copies allowed); ``audits`` has a row per stored photo.
    """
    ups = ups.dropDuplicates(["upload_id"])
    joined = ups.join(audits, "file_id", "left")
    good = joined.filter(F.col("flag").isNotNull()).select(
        "upload_id", "shelf_id", "shop_id", "file_id", "uploaded_at", "received_at",
        utc_date("received_at").alias("upload_day"), *audit.AUDIT_COLUMNS[1:])
    quarantine = joined.filter(F.col("flag").isNull()).select(
        "upload_id", "file_id", "received_at", utc_date("received_at").alias("upload_day"),
        F.when(F.col("file_id").isNull(), "no_file").otherwise("unknown_file").alias("reason"))
    return good.select(*UPLOAD_AUDIT_COLUMNS), quarantine


def audited_uploads(spark: SparkSession, base: str) -> DataFrame:
    """One audit row per distinct upload whose file exists."""
    good, _ = audit_upload_rows(tables.uploads(spark, base), audit_table.photo_audits(spark, base))
    return good


def upsert_partitioned(new: DataFrame, path: str, key: str, partition: str) -> None:
    """Merge ``new`` into the Parquet table at ``path`` by ``key``.

    Only partitions that ``new`` touches are rewritten (dynamic partition
    overwrite). Existing rows of those partitions whose key is not in ``new``
    are kept, so loading slices in any order, or the same slice twice, gives the
    same table. The merged rows are materialized before the overwrite.
    """
    spark = new.sparkSession
    # Only a missing path means a new table; an unreadable one must stop the job.
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    merged = new
    if existing is not None:
        # One row per calendar day touched: bounded by the days in the batch.
        touched = new.select(partition).distinct()
        keep = (existing.join(F.broadcast(touched), partition, "left_semi")
                .join(new.select(key), key, "left_anti"))
        merged = keep.select(*new.columns).unionByName(new)
    merged = materialize(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def append_new(rows: DataFrame, path: str, key: str, partition: str) -> None:
    """Append to the Parquet table at ``path`` the rows whose ``key`` it doesn't hold yet.

    For tables whose rows never change. Only partitions that ``rows`` touch are
    read, and none is rewritten. A slice loaded again adds what is missing, so a
    load that died half-way can be repeated.
    """
    rows = materialize(rows)
    if path_exists(rows.sparkSession, path):
        # One entry per calendar day touched.
        days = [r[0] for r in rows.select(partition).where(F.col(partition).isNotNull()).distinct().collect()]
        held = rows.sparkSession.read.schema(rows.schema).parquet(path).where(
            F.col(partition).isin(days) | F.col(partition).isNull())
        rows = rows.join(held.select(key), key, "left_anti").select(*rows.columns)
    if not rows.isEmpty():
        rows.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def upload_audit_folder(spark: SparkSession, base: str) -> str | None:
    """Folder of the upload audit table (``audits``) and its ``quarantine``, which batch jobs and the stream share."""
    return output_dir(spark, f"upload_audits/v{audit_table.RESULTS_VERSION}", base)


def audit_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Audit every distinct upload; upsert the audit table and write the quarantine."""
    good, quarantine = audit_upload_rows(tables.uploads(spark, base), audit_table.photo_audits(spark, base))
    out = upload_audit_folder(spark, base)
    if out:
        good = materialize(good)
        upsert_partitioned(good, f"{out}/audits", "upload_id", "upload_day")
        quarantine.write.mode("overwrite").partitionBy("upload_day").parquet(f"{out}/quarantine")
    return good


# ---------------------------------------------------------------- registry

REGISTRY_COLUMNS = ["shelf_id", "shop_id", "shelf_code", "layers", "status", "crawled_at", "n_crawls"]


def fold_crawls(crawl_rows: DataFrame) -> DataFrame:
    """Current registry row per shelf: its latest crawl, cleaned, plus crawl count."""
    c = crawl_rows.dropDuplicates(["crawl_id"])
    latest = F.struct("shop_id", "shelf_code", "layers", "status", "crawled_at")
    folded = c.groupBy("shelf_id").agg(F.max_by(latest, F.col("crawled_at")).alias("cur"),
                                       F.count(F.lit(1)).alias("n_crawls"))
    code = F.upper(F.regexp_replace(F.col("cur.shelf_code"), r"[\s\-]", ""))
    return folded.select("shelf_id", F.col("cur.shop_id").alias("shop_id"), code.alias("shelf_code"),
                         F.col("cur.layers").alias("layers"),
                         F.lower(F.trim(F.regexp_replace(F.col("cur.status"), r"^\s+|\s+$", ""))).alias("status"),
                         F.col("cur.crawled_at").alias("crawled_at"), "n_crawls")


def build_shelf_registry(spark: SparkSession, base: str) -> DataFrame:
    """Fold the crawl log into one current row per shelf, upserted into the registry table."""
    crawl_rows = tables.crawls(spark, base)
    out = output_dir(spark, "shelf_registry", base)
    if out:
        return upsert_registry(crawl_rows, out)
    return fold_crawls(crawl_rows)


def upsert_registry(crawl_rows: DataFrame, path: str) -> DataFrame:
    """Add crawls to the log at ``path/log`` and rebuild ``path/registry`` from it.

    The log is keyed by crawl_id, so a repeated crawl changes nothing, and the
    registry always reflects each shelf's latest crawl, so an older crawl
    arriving late never replaces a newer one.
    """
    spark = crawl_rows.sparkSession
    log_path, reg_path = f"{path}/log", f"{path}/registry"
    new = crawl_rows.dropDuplicates(["crawl_id"])
    if path_exists(spark, log_path):
        new = new.join(spark.read.parquet(log_path).select("crawl_id"), "crawl_id", "left_anti")
    materialize(new).select(crawl_rows.columns).write.mode("append").parquet(log_path)
    merged = spark.read.parquet(log_path)
    registry = materialize(fold_crawls(merged))
    registry.write.mode("overwrite").parquet(reg_path)
    return registry


def active_shelves(spark: SparkSession, base: str) -> DataFrame:
    return fold_crawls(tables.crawls(spark, base)).filter(F.col("status") == "active")


# ---------------------------------------------------------------- per-shelf state

def usable_shelf_audits(audits: DataFrame) -> DataFrame:
    return audits.filter((F.col("flag") == 1) & F.col("shelf_id").isNotNull())


def latest_status_rows(audits: DataFrame) -> DataFrame:
    latest = F.struct("upload_id", "file_id", "received_at", "total_area", "vacancy_rate")
    agg = (usable_shelf_audits(audits).groupBy("shelf_id")
           .agg(F.max_by(latest, F.struct("received_at", "upload_id")).alias("cur"),
                F.count(F.lit(1)).alias("n_usable")))
    return agg.select("shelf_id", "cur.upload_id", "cur.file_id", "cur.received_at", "cur.total_area",
                      "cur.vacancy_rate", "n_usable")


def upsert_latest_status(new_audits: DataFrame, audit_path: str, status_path: str) -> DataFrame:
    """Merge new upload audits into the audit table and refresh the status table.

    Audits are keyed by upload_id (``upsert_partitioned``), so loading the same
    or overlapping slices again changes nothing. The status table is then
    folded from the audit table: a shelf's row moves only to a later upload
    (received_at, then upload_id), so an older upload arriving late never
    replaces a newer one, and ``n_usable`` counts each upload once.
    """
    upsert_partitioned(new_audits, audit_path, "upload_id", "upload_day")
    spark = new_audits.sparkSession
    status = materialize(latest_status_rows(spark.read.parquet(audit_path)))
    status.write.mode("overwrite").parquet(status_path)
    return status


def latest_shelf_status(spark: SparkSession, base: str) -> DataFrame:
    """Per shelf, its latest usable audit and count of usable uploads, upserted by shelf."""
    audits = audited_uploads(spark, base)
    out = output_dir(spark, "shelf_status", base)
    if out:
        return upsert_latest_status(audits, f"{out}/audits", f"{out}/status")
    return latest_status_rows(audits)


def shelf_vacancy_history(spark: SparkSession, base: str) -> DataFrame:
    """Each usable audit of a shelf in arrival order with the previous one and the change.

    One shelf may hold a large share of all uploads, so the history is not a
    window per shelf (one task per shelf) but ``sequences.ordered_links``,
    which range-partitions the rows and splits a hot shelf over many tasks.
    """
    rows = usable_shelf_audits(audited_uploads(spark, base)).select(
        "shelf_id", "upload_id", "received_at", "vacancy_rate")
    linked = sequences.ordered_links(rows, "shelf_id", ["received_at", "upload_id"],
                                     ["upload_id", "vacancy_rate"])
    return linked.select("shelf_id", "upload_id", "received_at", "seq",
                         F.col("prev_upload_id"), "vacancy_rate", F.col("prev_vacancy_rate").alias("prev_rate"),
                         (F.col("vacancy_rate") - F.col("prev_vacancy_rate")).alias("delta"))


def stale_shelves(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Active shelves without a usable photo in the last ``days`` days of the data."""
    audits = audited_uploads(spark, base)
    cutoff = tables.uploads(spark, base).agg(
        (F.max(F.unix_micros("received_at")) - days * MICROS_PER_DAY).alias("c")).first().c
    usable = usable_shelf_audits(audits).groupBy("shelf_id").agg(
        F.max("received_at").alias("last_usable_at"))
    reg = active_shelves(spark, base).select("shelf_id", "shop_id")
    joined = reg.join(usable, "shelf_id", "left")
    if cutoff is not None:
        joined = joined.filter(F.col("last_usable_at").isNull() | (F.unix_micros("last_usable_at") <= cutoff))
    return joined.select("shelf_id", "shop_id", "last_usable_at")


def bar_count_vs_registry(spark: SparkSession, base: str) -> DataFrame:
    """Bars found per upload against the levels the registry records for the shelf."""
    audits = audited_uploads(spark, base).filter(F.col("readable") & F.col("flag").isin(1, 3))
    reg = fold_crawls(tables.crawls(spark, base)).filter(F.col("layers").isNotNull()).select("shelf_id", "layers")
    joined = join_dimension(audits, reg, "shelf_id")
    diff = F.col("n_bars") - F.col("layers")
    return joined.select("upload_id", "shelf_id", "flag", "n_bars", "layers", diff.alias("diff"),
                         (diff == 0).alias("matches"))


def bar_layout_outliers(spark: SparkSession, base: str, min_uploads: int = 3,
                        min_gap: int = 2) -> DataFrame:
    """Uploads whose bar count is far from the usual count for the claimed shelf.

    A shelf keeps its levels between photos, so an upload showing ``min_gap``
    or more bars fewer or more than the shelf's median is likely a cut-off
    photo or a photo of another shelf. Only readable uploads with bars
    (flags 1 and 3) count, and shelves with at least ``min_uploads`` of them.

    The median is exact and skew-safe: uploads are first counted per (shelf,
    bar count), which combines map-side, and a window over each shelf's few
    distinct counts finds the lower median (the smallest count reaching half
    of the shelf's uploads).
    """
    rows = audited_uploads(spark, base).filter(
        F.col("readable") & F.col("flag").isin(1, 3) & (F.col("n_bars") > 0) & F.col("shelf_id").isNotNull())
    counts = rows.groupBy("shelf_id", "n_bars").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("shelf_id").orderBy("n_bars")
    cum = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("c").over(Window.partitionBy("shelf_id"))))
    medians = (cum.filter(F.col("total") >= min_uploads)
               .groupBy("shelf_id")
               .agg(F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("n_bars"))).alias("median_bars"),
                    F.first("total").alias("n_uploads")))
    joined = rows.join(medians, "shelf_id")
    gap = F.col("n_bars") - F.col("median_bars")
    return joined.filter(F.abs(gap) >= min_gap).select(
        "upload_id", "shelf_id", "file_id", "received_at", "flag", "n_bars", "median_bars", "n_uploads",
        gap.alias("gap"))


def shelf_shop_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Uploads whose shop is not the registry owner of the claimed shelf."""
    ups = tables.distinct_uploads(spark, base).filter(F.col("shelf_id").isNotNull())
    reg = fold_crawls(tables.crawls(spark, base)).select("shelf_id", F.col("shop_id").alias("registry_shop_id"))
    joined = join_dimension(ups, reg, "shelf_id")
    return joined.filter(F.col("shop_id") != F.col("registry_shop_id")).select(
        "upload_id", "shelf_id", "file_id", "received_at", F.col("shop_id").alias("upload_shop_id"),
        "registry_shop_id")


# ---------------------------------------------------------------- reports

def _flag_counts():
    return [F.count(F.lit(1)).alias("n_uploads"),
            F.count(F.when(F.col("flag") == 1, 1)).alias("n_usable"),
            F.count(F.when(F.col("flag") == 2, 1)).alias("n_qr"),
            F.count(F.when(F.col("flag") == 3, 1)).alias("n_abnormal")]


def daily_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Audited uploads per day by verdict, unreadable files counted apart."""
    agg = audited_uploads(spark, base).groupBy("upload_day").agg(
        *_flag_counts(), F.count(F.when(~F.col("readable"), 1)).alias("n_unreadable"))
    return agg.select("upload_day", "n_uploads", "n_usable", "n_qr", "n_abnormal", "n_unreadable",
                      (F.col("n_usable") / F.col("n_uploads")).alias("usable_share"))


def shop_flag_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per shop: audited uploads by verdict and the share of abnormal photos."""
    agg = audited_uploads(spark, base).groupBy("shop_id").agg(*_flag_counts())
    names = tables.shops(spark, base).select(
        "shop_id", F.regexp_replace(F.col("shop_name"), r"^\s+|\s+$", "").alias("shop_name"))
    joined = join_dimension(agg, names, "shop_id", "left")
    return joined.select("shop_id", "shop_name", "n_uploads", "n_usable", "n_qr", "n_abnormal",
                         (F.col("n_abnormal") / F.col("n_uploads")).alias("abnormal_share"))


def _usable_with_city(spark: SparkSession, base: str) -> DataFrame:
    rows = audited_uploads(spark, base).filter(F.col("flag") == 1)
    city = tables.shops(spark, base).select("shop_id", clean_text("city").alias("city"))
    return join_dimension(rows, city, "shop_id")


def vacancy_rollup_city_week(spark: SparkSession, base: str) -> DataFrame:
    """Average vacancy of usable photos by city and week, with city and grand totals."""
    rows = _usable_with_city(spark, base).withColumn("week_start", week_start(F.col("upload_day")))
    return (rows.rollup("city", "week_start")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("vacancy_rate").alias("avg_vacancy"))
            .select("city", "week_start", "n", "avg_vacancy"))


def approx_vacancy_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of vacancy per city (mergeable sketch)."""
    rows = _usable_with_city(spark, base).filter(F.col("vacancy_rate").isNotNull())
    q = F.percentile_approx("vacancy_rate", [0.5, 0.9], accuracy)
    agg = rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def top_empty_shelves(spark: SparkSession, base: str, k: int = 10, min_photos: int = 3,
                      salt: int = 64) -> DataFrame:
    """Per city, the ``k`` shelves with the highest average vacancy (at least ``min_photos``).

    Two-stage top-k: shelves are first ranked within (city, hash bucket) and
    only each bucket's best ``k`` reach the per-city ranking, so a city holding
    most shelves is never sorted in one task.
    """
    rows = _usable_with_city(spark, base).filter(
        F.col("shelf_id").isNotNull() & F.col("vacancy_rate").isNotNull())
    per_shelf = (rows.groupBy("city", "shelf_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.avg("vacancy_rate").alias("avg_vacancy"))
                 .filter(F.col("n") >= min_photos))
    order = [F.col("avg_vacancy").desc(), F.col("shelf_id").asc()]
    bucket = F.pmod(F.xxhash64("shelf_id"), F.lit(salt))
    local = (per_shelf.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("city", "_b").orderBy(*order)))
             .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("city").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("city", F.col("rank").cast("int"), "shelf_id", "n",
                                                    "avg_vacancy")


def uploads_per_shelf_day(spark: SparkSession, base: str) -> DataFrame:
    """Uploads and distinct files per claimed shelf and day."""
    ups = tables.distinct_uploads(spark, base).withColumn("day", utc_date("received_at"))
    return ups.groupBy("shelf_id", "day").agg(F.count(F.lit(1)).alias("n_uploads"),
                                               F.count_distinct("file_id").alias("n_files"))


def approx_distinct_shelves_daily(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Per day: exact distinct uploads and a HyperLogLog++ estimate of distinct shelves."""
    ups = tables.distinct_uploads(spark, base).withColumn("day", utc_date("received_at"))
    return ups.groupBy("day").agg(F.count(F.lit(1)).alias("n_uploads"),
                                  F.approx_count_distinct("shelf_id", rsd).alias("n_shelves"))


def upload_latency(spark: SparkSession, base: str) -> DataFrame:
    """Lag from device to server per (source, device): nearest-rank p50/p95 and late share.

    Exact percentiles without gathering a group's rows: lags are first counted
    per (group, value) with map-side combining, then a window over each group's
    distinct values finds the first value whose running count reaches the rank.
    """
    cleaned, _ = ingest(spark, base)
    rows = cleaned.filter(F.col("lag_seconds").isNotNull())
    keys = ["source", "device_norm"]
    counts = rows.groupBy(*keys, "lag_seconds").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("lag_seconds")
    cum = counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    return cum.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("lag_seconds"))).alias("p50_lag_s"),
        F.min(F.when(F.col("cum") * 20 >= F.col("n") * 19, F.col("lag_seconds"))).alias("p95_lag_s"),
        (F.sum(F.when(F.col("lag_seconds") > 86400, F.col("c")).otherwise(0)) / F.first("n")).alias("late_share"),
    ).select("source", "device_norm", "n", "p50_lag_s", "p95_lag_s", "late_share")


def weekly_shelf_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per shop and week, the share of its active shelves with a usable photo that week."""
    bounds = tables.uploads(spark, base).agg(week_start(utc_date(F.min("received_at"))).alias("first"),
                                             week_start(utc_date(F.max("received_at"))).alias("last"))
    active = active_shelves(spark, base).select("shelf_id", "shop_id")
    shops = active.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n_active"))
    # One row with the first and the last week; without uploads they are NULL and give no weeks.
    grid = shops.join(F.broadcast(bounds)).select(
        "shop_id", "n_active", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    covered = (usable_shelf_audits(audited_uploads(spark, base))
               .select("shelf_id", week_start(F.col("upload_day")).alias("week_start")).distinct())
    covered = join_dimension(covered, active, "shelf_id")
    per_week = covered.groupBy("shop_id", "week_start").agg(F.count(F.lit(1)).alias("n_covered"))
    out = grid.join(per_week, ["shop_id", "week_start"], "left")
    n_cov = F.coalesce(F.col("n_covered"), F.lit(0).cast("long"))
    return out.select("shop_id", "week_start", "n_active", n_cov.alias("n_covered"),
                      (n_cov / F.col("n_active")).alias("coverage"))


# Reference SQL (DuckDB) for the jobs above that SQL can state exactly; tests
# compare the jobs with them.
DISTINCT_UPLOADS_SQL = "SELECT DISTINCT ON (upload_id) * FROM photo_uploads"

INGEST_UPLOADS_SQL = f"""
WITH u AS ({DISTINCT_UPLOADS_SQL}),
s AS (SELECT DISTINCT shelf_id FROM shelf_crawls)
SELECT u.upload_id, u.shelf_id, u.shop_id, u.file_id, u.uploaded_at, u.received_at,
       lower(regexp_replace(u.device, '\\s+', '', 'g')) AS device_norm, u.source,
       CASE WHEN u.file_id IS NULL THEN 'no_file'
            WHEN u.file_id NOT IN (SELECT file_id FROM photo_files) THEN 'unknown_file'
            ELSE 'ok' END AS status,
       coalesce(u.shelf_id IN (SELECT shelf_id FROM s), false) AS shelf_known,
       CASE WHEN u.uploaded_at IS NOT NULL THEN
            CAST(trunc((epoch_us(u.received_at) - epoch_us(u.uploaded_at)) / 1000000.0) AS BIGINT) END AS lag_seconds
FROM u
"""

UPLOAD_LATENCY_SQL = f"""
WITH i AS ({INGEST_UPLOADS_SQL}),
r AS (SELECT source, device_norm, lag_seconds,
             row_number() OVER (PARTITION BY source, device_norm ORDER BY lag_seconds) AS rn,
             count(*) OVER (PARTITION BY source, device_norm) AS n
      FROM i WHERE lag_seconds IS NOT NULL)
SELECT source, device_norm, CAST(max(n) AS BIGINT) AS n,
       min(CASE WHEN rn * 2 >= n THEN lag_seconds END) AS p50_lag_s,
       min(CASE WHEN rn * 20 >= 19 * n THEN lag_seconds END) AS p95_lag_s,
       avg(CASE WHEN lag_seconds > 86400 THEN 1.0 ELSE 0.0 END) AS late_share
FROM r GROUP BY source, device_norm
"""

UPLOADS_PER_SHELF_DAY_SQL = f"""
SELECT shelf_id,
       CAST(DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS DATE) AS day,
       CAST(count(DISTINCT upload_id) AS BIGINT) AS n_uploads,
       CAST(count(DISTINCT file_id) AS BIGINT) AS n_files
FROM ({DISTINCT_UPLOADS_SQL}) u
GROUP BY 1, 2
"""

SHELF_SHOP_MISMATCH_SQL = f"""
WITH c AS (SELECT DISTINCT ON (crawl_id) * FROM shelf_crawls),
reg AS (SELECT shelf_id, arg_max(shop_id, crawled_at) AS registry_shop_id FROM c GROUP BY shelf_id),
u AS ({DISTINCT_UPLOADS_SQL})
SELECT u.upload_id, u.shelf_id, u.file_id, u.received_at, u.shop_id AS upload_shop_id, reg.registry_shop_id
FROM u JOIN reg ON u.shelf_id = reg.shelf_id
WHERE u.shop_id <> reg.registry_shop_id
"""
