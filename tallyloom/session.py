"""Spark session configuration and the shared directory for data that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches repeat the same stages; the default 100-entry cache evicts their code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the config the jobs are tuned for, plus any ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = f"file://{temp_dir}"
    if urlparse(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so downstream steps do not recompute it."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose cost cannot be estimated from its input size."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may scale up, so its current core count is only a lower bound.
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
