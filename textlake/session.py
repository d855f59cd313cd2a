"""Session helpers: a tuned local session for tests and benchmarks, and the shared work folder.

Jobs that cut lineage or write intermediate tables do so under the folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a local session without it
gets a fresh private folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
    # Streaming deduplication keeps one key per article; RocksDB holds that state off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g",
                  app_name: str = "textlake", extra: dict | None = None) -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC as the session time zone."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", memory))
    for key, value in {**_SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, creating a private one for local sessions.

    On a cluster the folder must be shared by all executors, so it has to be configured through
    ``spark.checkpoint.dir``; a missing setting there is an error rather than a guess.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="textlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared work folder for a table written by ``name``."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "textlake", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run Python on the executors (model training and scoring) pickle functions of this
    package by reference. A cluster deployment installs the package on the executors or passes
    it with ``--py-files``, so this does nothing there. A local session whose Python workers
    start outside the package's folder gets a zip of the package added with ``addPyFile``, once
    per application.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="textlake-package-")
    archive = shutil.make_archive(os.path.join(folder, "textlake"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
