"""Session settings and lineage helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile

from pyspark import StorageLevel
from pyspark.resource import ResourceProfile, ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import DataFrame, SparkSession

# Settings the photo jobs rely on; reading photos sets the size of batches (see
# keep_pixel_batches_small).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.session.timeZone": "UTC",
    # Jobs cut lineage with checkpoints; remove their files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LOCAL_SPLIT_BYTES = 1024 * 1024
LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str = "local[*]", app_name: str = "shelfscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # Small local tables: pixel columns compress about tenfold, so a
        # default 128 MB split would put a whole table's photos in one task.
        # Small splits give each Parquet row group its own task.
        conf["spark.sql.files.maxPartitionBytes"] = str(LOCAL_SPLIT_BYTES)
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ship_package(spark)
    return spark


PIXEL_BATCH_ROWS = 32
PIXEL_BATCH_BYTES = 8 * 1024 * 1024


def keep_pixel_batches_small(spark: SparkSession) -> None:
    """Bound the photos that a task holds in memory at once, for the rest of the session.

    A photo row holds its pixels: the 4096 rows that Spark's Parquet reader takes by default
    fill gigabytes, and its Arrow batches of 64 MB are held several times on the way to
    Python. Both settings exist for whole sessions only and are read when a query runs.
    They change no result; a lower number of rows is kept.
    """
    rows = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(rows, min(int(spark.conf.get(rows)), PIXEL_BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PIXEL_BATCH_BYTES)


PIXEL_TASK_CORES = 2
_PROFILES: dict[str, ResourceProfile] = {}


def executor_cores(spark: SparkSession) -> int:
    """Cores of each executor as far as the settings tell, else 1."""
    own = re.match(r"local-cluster\[\s*\d+\s*,\s*(\d+)", spark.sparkContext.master)
    return int(spark.conf.get("spark.executor.cores", None) or (own[1] if own else 1))


def pixel_tasks(spark: SparkSession) -> ResourceProfile | None:
    """The resource profile of tasks that read stored pixels: two cores each, so that half as many share a heap.

    A Parquet file may keep a thousand photos in one page, which has to be unpacked as a
    whole: such a task takes about 1 GB whatever the size of its batches. None where executors
    have a single core or, as in local mode, tasks can't have a profile.
    """
    sc = spark.sparkContext
    if re.match(r"local(\[|$)", sc.master) or executor_cores(spark) < PIXEL_TASK_CORES:
        return None
    if sc.applicationId not in _PROFILES:            # a stage can't mix profiles, even equal ones
        _PROFILES[sc.applicationId] = ResourceProfileBuilder().require(TaskResourceRequests().cpus(PIXEL_TASK_CORES)).build
    return _PROFILES[sc.applicationId]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    On a local master the package is zipped once per application and added
    with ``addPyFile``, so tasks can import it wherever the driver process was
    started. On a cluster the package is shipped at submission instead
    (``spark-submit --py-files shelfscope.zip`` or an installed wheel), and
    nothing is written to the driver's local disk here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="shelfscope-pkg-")
    archive = os.path.join(folder, "shelfscope.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for dirpath, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder for ``materialize``.

    The shared folder the cluster names in ``spark.checkpoint.dir`` when set.
    A local session without one gets a fresh folder of its own; a cluster
    without one gets None, and ``materialize`` persists instead.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-ckpt-"))
        return sc.getCheckpointDir()
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a shared checkpoint folder the rows are written there (``checkpoint``),
    so a lost executor does not force the upstream pixel work to rerun. Without
    one, the rows are persisted in memory and on disk instead.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def output_dir(spark: SparkSession, name: str, base: str | None = None) -> str | None:
    """Folder where job ``name`` writes its tables for the input folder ``base``.

    Taken from the session setting ``shelfscope.output.dir``, else a folder
    beside the checkpoint folder (the cluster's shared one, or a local
    session's own); None on a cluster where neither is configured, in which
    case jobs only return their rows. Each input folder gets its own
    subfolder, so tables upserted from different inputs never mix.
    """
    root = spark.conf.get("shelfscope.output.dir", None)
    if not root:
        ckpt = checkpoint_dir(spark)
        if not ckpt:
            return None
        root = f"{ckpt.rstrip('/')}/shelfscope-output"
    folder = f"{root.rstrip('/')}/{name}"
    if base is not None:
        folder += "-" + hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return folder


_CODE_VERSION: list[str] = []


def code_version() -> str:
    """A short fingerprint of this package's source code.

    Streaming checkpoints and the state they hold only fit the query code
    that wrote them, so stream folders carry this tag: changed code starts
    from a fresh checkpoint instead of resuming an incompatible one.
    """
    if not _CODE_VERSION:
        root = os.path.dirname(os.path.abspath(__file__))
        digest = hashlib.sha1()
        for dirpath, dirnames, names in sorted(os.walk(root)):
            dirnames.sort()
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    digest.update(os.path.relpath(full, root).encode())
                    with open(full, "rb") as fh:
                        digest.update(fh.read())
        _CODE_VERSION.append(digest.hexdigest()[:10])
    return _CODE_VERSION[0]
