"""Declared schemas and readers for the input tables.

Every reader passes its schema to ``spark.read`` so that no job depends on
inference, and selects only the columns a job asks for, so the Parquet scan
prunes the rest (the pixel column in particular).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscope.session import keep_pixel_batches_small, ship_package

POINT = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
POLY = T.ArrayType(POINT)

PHOTO_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

PHOTO_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("shelf_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("caption", T.StringType()),
])

SHELF_CRAWLS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("shelf_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("shelf_code", T.StringType()),
    T.StructField("layers", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("source_url", T.StringType()),
])

SHOPS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("owner_phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("chain", T.StringType()),
])

PHOTO_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("reason_code", T.IntegerType()),
    T.StructField("vacancy_pct", T.IntegerType()),
    T.StructField("comment", T.StringType()),
])

REASON_CODES = T.StructType([
    T.StructField("reason_code", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("description", T.StringType()),
])

QR_PAYLOADS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "qr_payloads": QR_PAYLOADS,
    "photo_files": PHOTO_FILES,
    "photo_uploads": PHOTO_UPLOADS,
    "shelf_crawls": SHELF_CRAWLS,
    "shops": SHOPS,
    "photo_reviews": PHOTO_REVIEWS,
    "reason_codes": REASON_CODES,
}

# Columns each table promises never to leave empty; rows breaking that do not
# fit the declared schema.
REQUIRED = {
    "photo_files": ["file_id", "origin", "height", "width", "n_channels", "mode", "data"],
    "photo_uploads": ["upload_id", "received_at", "shop_id", "source", "app_version"],
    "shelf_crawls": ["crawl_id", "shelf_id", "shop_id", "crawled_at", "status", "source_url"],
    "shops": ["shop_id", "shop_name", "city"],
    "photo_reviews": ["review_id", "file_id", "reviewer", "reviewed_at"],
    "reason_codes": ["reason_code", "label", "description"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    ship_package(spark)
    if name == "photo_files":
        keep_pixel_batches_small(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def photo_files(spark: SparkSession, base: str, with_pixels: bool = True) -> DataFrame:
    cols = ["file_id", "origin", "height", "width", "n_channels", "data"]
    if not with_pixels:
        cols = cols[:-1]
    return read_table(spark, base, "photo_files", cols)


def uploads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "photo_uploads")


def distinct_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Upload records with resent copies folded: one row per upload_id.

    Copies are identical in every column, so any row of an upload_id stands for
    it. ``dropDuplicates`` on the key aggregates map-side first, so a resent
    record costs a hash-table hit rather than a shuffled row.
    """
    return uploads(spark, base).dropDuplicates(["upload_id"])


def crawls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shelf_crawls")


def shops(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shops")


def qr_payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "qr_payloads")


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "photo_reviews")


def reason_codes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reason_codes")
