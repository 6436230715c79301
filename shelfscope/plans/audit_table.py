"""One table of photo audits that jobs, reports and streams share.

An audit reads every pixel of a photo; reports need only its few numbers. So the
audits are kept, for each set of thresholds, and only data files of the photo
table that are new or changed since are audited again. A run first writes its
audits and then, in one small file, the data files that they cover. Audits that
no such file names don't count, so a reader never sees half a run, and a run that
died is repeated.

A run takes as many data files as hold `vacancy.BROADCAST_MAX_ROWS` photos. Its shelf
rectangles are thus always few enough to be broadcast, and no pixel is ever shuffled,
however many photos there are.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import vacancy
from shelfscope.plans import audit
from shelfscope.session import output_dir, path_exists
from shelfscope.sources import tables

# Raise this when the audit gives other results for the same photos and thresholds.
RESULTS_VERSION = 1
FILE_AUDITS = ("file_id long, readable boolean, flag int, n_bars long, x1 int, x2 int, y1 int, y2 int, "
               "total_area long, stocked_area double, vacancy_rate double")
RUNS_BROADCAST_MAX_ROWS = 1_000_000


def stored_parts(spark: SparkSession, base: str) -> DataFrame:
    """The photo table with ``path`` and ``part``, a hash of the data file's path, size and time, on every row."""
    rows = tables.read_table(spark, base, "photo_files")
    at = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    return rows.select("*", at[0].alias("path"), F.xxhash64(*at).alias("part"))


def covered(spark: SparkSession, folder: str) -> DataFrame:
    """``(part, run)``: the run that audited each data file, one if several did."""
    if not path_exists(spark, f"{folder}/parts"):
        return spark.createDataFrame([], "part long, run string")
    return spark.read.schema("part long, run string").parquet(f"{folder}/parts").groupBy("part").agg(F.min("run").alias("run"))


def table_folder(spark: SparkSession, base: str, t: audit.Thresholds) -> str | None:
    key = hashlib.sha1(repr((RESULTS_VERSION, t)).encode()).hexdigest()[:12]
    return output_dir(spark, f"photo_audits/{key}", base)


def photo_audits(spark: SparkSession, base: str, t: audit.Thresholds = audit.Thresholds(),
                 only_if_complete: bool = False) -> DataFrame | None:
    """One audit row per stored photo under folder ``base``, from the shared table where it has them.

    With ``only_if_complete`` nothing is audited: the result is None unless the table
    covers every stored photo. Without a shared folder the photos are audited each time.
    """
    folder = table_folder(spark, base, t)
    if folder is None:
        return None if only_if_complete else audit.audit_photos(spark, base, t)
    rows = stored_parts(spark, base)
    parts = rows.groupBy("path", "part").agg(F.count(F.lit(1)).alias("photos"))
    known = covered(spark, folder)
    # A list of data files, not of photos; the reader's own listing of them is on the driver as well.
    missing = parts.join(known, "part", "left_anti").select("path", "photos").collect()
    if missing and only_if_complete:
        return None
    runs = in_runs(missing, vacancy.BROADCAST_MAX_ROWS)
    for paths in runs:
        whole = len(runs) == 1 and known.isEmpty()
        add_run(rows if whole else rows.where(F.col("path").isin(paths)), folder, t)
    runs = parts.select("part").join(covered(spark, folder), "part")
    runs = F.broadcast(runs) if runs.count() <= RUNS_BROADCAST_MAX_ROWS else runs
    if not path_exists(spark, f"{folder}/audits"):
        return spark.createDataFrame([], FILE_AUDITS)
    kept = spark.read.schema(f"{FILE_AUDITS}, part long, run string").parquet(f"{folder}/audits")
    return kept.join(runs, ["part", "run"], "left_semi").select(*audit.AUDIT_COLUMNS)


def in_runs(files: list[tuple[str, int]], most: int) -> list[list[str]]:
    """Data files given with their photo counts, in groups of at most ``most`` photos (or one file)."""
    groups, held = [], most
    for path, photos in sorted(files):
        if held + photos > most:
            groups.append([])
            held = 0
        groups[-1].append(path)
        held += photos
    return groups


def add_run(rows: DataFrame, folder: str, t: audit.Thresholds) -> None:
    """Audit the photos in ``rows`` and add them to the table, with the data files that they fill."""
    run = f"run-{uuid.uuid4().hex}"
    audits = audit.audit_files(rows.drop("path", "part"), t)
    audits.join(rows.select("file_id", "part"), "file_id").write.parquet(f"{folder}/audits/run={run}")
    rows.select("part").distinct().coalesce(1).write.parquet(f"{folder}/parts/run={run}")
