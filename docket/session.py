"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions; UTC keeps
# upload days stable; ANSI stays on, so the code uses try_* where a value may
# not convert.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Files of checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen keys, running aggregates) lives in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "docket", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster that setting must name shared storage. Only a local session
    without it gets a fresh folder of its own, which is then also used as the
    checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    active = spark.sparkContext.getCheckpointDir()
    if configured and not active:
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or active
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="docket-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def writer_tasks(spark: SparkSession) -> int:
    """Tasks to use for writes of one file per key: the cluster's parallelism."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``: ``out_dir`` when given, else a
    fresh sub-folder of the shared folder. Nothing is ever cleared."""
    if out_dir:
        return out_dir.rstrip("/")
    return os.path.join(shared_dir(spark), "docket-runs", job, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files``
    would), once per application. Needed before jobs that run Python on
    executors."""
    import zipfile

    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if sc.applicationId in _SHIPPED or not os.path.isdir(package_dir):
        # Already shipped, or imported from an archive the cluster already has.
        return
    # Spark itself hands the file to the executors, so the driver's own disk will do.
    archive = os.path.join(tempfile.mkdtemp(prefix="docket-py-"), "docket.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


@contextmanager
def listing_tasks_per_core(spark: SparkSession):
    """List a folder of many partition folders with one task per core.

    Spark lists large folder trees with a job of up to 10,000 tasks, one per
    path when there are fewer; for thousands of small per-document folders
    those tasks cost more than the listing. File sources list when they are
    created, so only that step runs with the changed setting.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(max(2, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
