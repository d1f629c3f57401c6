"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC calendar arithmetic, adaptive execution
# (partition coalescing, skew-join splitting, runtime broadcast choice) and
# Arrow batches small enough for long pages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (deduplication keys, per-URL minima, recent-link memory)
    # lives in RocksDB on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tickerlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_SHIPPED: set = set()
_ARCHIVE: list = []


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, whatever their working directory.

    The package is zipped once per driver process and added with
    ``addPyFile`` once per application; Spark distributes it to executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if not _ARCHIVE:
        import shutil
        import tempfile

        root = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="tickerlens-pkg-")
        _ARCHIVE.append(shutil.make_archive(os.path.join(staging, "tickerlens"), "zip", os.path.dirname(root), "tickerlens"))
    sc.addPyFile(_ARCHIVE[0])
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage outputs write only
    below this folder.  On a cluster it must be set (to shared storage); only
    a local-mode session without one gets a fresh folder on the local disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            import tempfile

            path = tempfile.mkdtemp(prefix="tickerlens-ckpt-")
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` where none is set (tests, local runs)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return checkpoint_dir(spark)
