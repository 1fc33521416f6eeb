"""Session helpers: building a session and locating the shared working folder.

Jobs that write tables (marts, replicas, quarantine, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so written tables and ``DataFrame.checkpoint()`` output
survive the loss of any executor. Only a local session without that setting
(tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folder chosen for a local session that has no shared folder configured.
_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(app_name: str = "pluvio", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions. The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, also used for checkpoints; a cluster
    session without it is an error, since a machine-local folder would not be
    visible to the other executors.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _LOCAL_FALLBACK.get(id(spark.sparkContext))
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="pluvio-")
        _LOCAL_FALLBACK[id(spark.sparkContext)] = base
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
