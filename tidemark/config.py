"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

INDEX_PREFIX = "dau_info_"
TOPIC_PREFIX = "ODS_"
BATCH_INTERVAL_MS = 3000


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Python workers import it, and neither an installed copy nor the driver's
    folder may be there.  Spark's file server copies the archive from the
    driver to every executor, later ones included.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-package-"), "tidemark_package.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    file.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Date and hour columns are computed from epoch milliseconds with integer
    arithmetic and do not depend on the session zone; the zone is pinned so
    that timestamp columns render the same everywhere.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # of a repeated JSON member, the last value counts
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def size_for_input(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 << 20) -> None:
    """Size shuffles for an input of ``input_bytes``.

    Starts with one shuffle partition per ``partition_bytes`` of input (at
    least the number of task slots) and lets adaptive execution merge small
    ones, so a partition neither spills heavily nor leaves cores idle; scans
    split files at the same size.
    """
    slots = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(max(slots, input_bytes // partition_bytes)))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes // 2))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(partition_bytes // 2))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (session conf or the context's
    checkpoint directory).  There is no machine-local fallback: on a cluster
    every executor must see the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
