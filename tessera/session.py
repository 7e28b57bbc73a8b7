"""Spark session settings shared by the jobs and their tests.

The jobs themselves never create a session: they take one from the caller so
that a cluster keeps its own configuration.  ``local_session`` builds the
single-machine session used by tests and the command-line runner, with the
settings the jobs rely on (AQE with skew-join splitting, UTC time, Arrow
batches for the few pandas steps).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects; a cluster session should carry the same ones.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Scene rasters are megabytes per row: cut Arrow batches by bytes as well
    # as by rows, so a batch of large rasters stays within a task's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app_name: str = "tessera",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session with the job settings, the UI off and a scratch checkpoint dir.

    Its Python workers find this package wherever the program was started.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.executorEnv.PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a scratch one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    folder = tempfile.mkdtemp(prefix="tessera-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names (``spark.checkpoint.dir``); an error when none is set.

    Jobs that cut lineage with ``checkpoint()`` call this first: on a cluster
    the folder must be shared by all executors, so no local folder is chosen
    here (``local_session`` sets one for single-machine runs).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster before running this job")
    spark.sparkContext.setCheckpointDir(named)
    return named


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")
