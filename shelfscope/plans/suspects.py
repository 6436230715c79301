"""Uploads that seem to show another shelf than the one claimed, and the shops they come from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import duplicates
from shelfscope.plans.uploads import join_dimension, shelf_shop_mismatch
from shelfscope.session import materialize
from shelfscope.sources import tables


def shelf_id_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Uploads whose QR code names a shelf other than the claimed one.

    Codes without a shelf id (foreign codes, failed reads) say nothing. ``code_shelf_known``
    tells a code of another shelf in the registry from one the registry never saw.
    """
    named = F.regexp_extract("payload", r"\bshelf_id=(\d+)", 1).try_cast("long")
    codes = tables.qr_payloads(spark, base).select("file_id", named.alias("code_shelf_id")).where("code_shelf_id IS NOT NULL")
    wrong = (tables.distinct_uploads(spark, base).join(codes, "file_id")
             .where(F.col("shelf_id") != F.col("code_shelf_id")))
    known = tables.crawls(spark, base).select(F.col("shelf_id").alias("code_shelf_id")).distinct()
    return (join_dimension(wrong, known.withColumn("_known", F.lit(True)), "code_shelf_id", "left")
            .select("upload_id", "shelf_id", "shop_id", "file_id", "received_at", "code_shelf_id",
                    F.col("_known").isNotNull().alias("code_shelf_known")))


def reused_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Uploads of a photo, or a pixel-identical copy, that came first for another shelf."""
    groups = duplicates.file_groups(materialize(duplicates.pixel_digests(tables.photo_files(spark, base))))
    ups = materialize(tables.distinct_uploads(spark, base).where("shelf_id IS NOT NULL").join(groups, "file_id")
                      .select("upload_id", "shop_id", "shelf_id", "received_at", "group_id"))
    first = ups.groupBy("group_id").agg(
        F.min_by("shelf_id", F.struct("received_at", "upload_id")).alias("first_shelf_id"))
    return join_dimension(ups, first, "group_id").where("shelf_id != first_shelf_id")


def suspect_uploads_by_shop(spark: SparkSession, base: str) -> DataFrame:
    """Per shop, its uploads with a wrong QR code, a reused photo or another shop's shelf.

    Uploads and signs are stacked and folded per upload, then per shop; both
    steps combine before their shuffle.
    """
    signs = {
        "n_wrong_code": shelf_id_mismatch(spark, base),
        "n_reused": reused_uploads(spark, base),
        "n_wrong_shop": shelf_shop_mismatch(spark, base).withColumnRenamed("upload_shop_id", "shop_id"),
        "n_uploads": tables.distinct_uploads(spark, base),
    }
    stacked = reduce(DataFrame.unionByName, [
        rows.select("shop_id", "upload_id", *[F.lit(int(name == sign)).alias(name) for name in signs])
        for sign, rows in signs.items()])
    per_upload = stacked.groupBy("shop_id", "upload_id").agg(*[F.max(name).alias(name) for name in signs])
    suspect = F.greatest("n_wrong_code", "n_reused", "n_wrong_shop")
    shops = per_upload.groupBy("shop_id").agg(
        *[F.sum(name).alias(name) for name in signs], F.sum(suspect).alias("n_suspect"))
    return shops.select("shop_id", "n_uploads", "n_wrong_code", "n_reused", "n_wrong_shop", "n_suspect",
                        (F.col("n_suspect") / F.col("n_uploads")).alias("suspect_share"))
