"""Session-level helpers: working folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a "small" side is no longer broadcast but joined by shuffle.
DEFAULT_BROADCAST_ROWS = 100_000
# Megabytes of a stored table that one task scans. Its columns repeat themselves, so a megabyte holds
# tens of thousands of rows, and what a task sorts before a shuffle is many times what it reads.
SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
SPARK_SCAN_BYTES, SCAN_BYTES = "134217728b", "16m"
# Megabytes that one task reads after a shuffle, where the shuffle has enough partitions. Keys and days
# compress so well that a task takes up to seventy times as much memory to sort or join them.
SHUFFLE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPARK_SHUFFLE_BYTES, SHUFFLE_BYTES = "67108864b", "8m"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting (tests, a laptop) a fresh folder is
    made and registered; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="advertlake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the checkpoint folder for one job run; writers make it."""
    return f"{checkpoint_dir(spark)}/advertlake/{name}/{uuid.uuid4().hex}"


def published_dir(spark: SparkSession, name: str) -> str:
    """The path of a published table, the same in every run, so that a new version replaces the old one."""
    return f"{checkpoint_dir(spark)}/advertlake/published/{name}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; otherwise leave it to the planner.

    Used for dictionaries and rule tables whose size does not grow with the
    data; the count is cheap and makes the bound explicit rather than assumed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder) from ``tables_dir``.

    Unless the session sets sizes of its own, tasks scan ``SCAN_BYTES`` each from then on and read
    about ``SHUFFLE_BYTES`` after a shuffle.
    """
    if spark.conf.get(SCAN_SIZE) == SPARK_SCAN_BYTES:
        spark.conf.set(SCAN_SIZE, SCAN_BYTES)
    if spark.conf.get(SHUFFLE_SIZE) == SPARK_SHUFFLE_BYTES:
        spark.conf.set(SHUFFLE_SIZE, SHUFFLE_BYTES)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python tasks, once per application.

    Page parsing and markup removal run in Python workers, which import
    ``advertlake``. When the package is not installed on the executors, a zip
    of it is added with ``addPyFile`` so Spark distributes it with the tasks.
    """
    spark = spark or SparkSession.active()
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="advertlake-pkg-"), "advertlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
