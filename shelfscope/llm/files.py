"""Reading large binary files in blocks, from whatever store Spark lists them in."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import checkpoint_dir

BLOCK_BYTES = 8 << 20


def file_blocks(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES, suffix: str = "") -> DataFrame:
    """``(path, size, start)``: a row per block of every file in ``folder``, spread over the tasks.

    Only the listing is read here; empty files have no block.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder).select("path", F.col("length").alias("size")).where("size > 0")
    blocks = files.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes).cast("long"))))
    return blocks.repartition(max(1, spark.sparkContext.defaultParallelism * 4), "path", "start")


def store_of(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The local, HDFS, S3 or other store of a file that Arrow knows, and the path in it."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), unquote(parts.path)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(parts.scheme, parts.scheme)
    store, path = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")
    return store, unquote(path)


def open_file(uri: str):
    """A seekable file to read."""
    store, path = store_of(uri)
    return store.open_input_file(path)


def create_file(uri: str):
    """A new file to write; folders that are missing are made."""
    store, path = store_of(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared checkpoint folder, for files that a job writes and reads again."""
    root = checkpoint_dir(spark)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a `scratch_folder` of this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A `scratch_folder` that is removed at the end, with what the job wrote there."""
    folder = scratch_folder(spark, name)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)
