"""Spark session and work-folder helpers.

Every job in this package is a function of DataFrames; this module only builds a
session with the settings those functions assume (UTC clock, adaptive execution,
Arrow batches) and finds a shared folder for intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


INITIAL_SHUFFLE_PARTITIONS = 4096


def get_session(master: str | None = None, app_name: str = "pricebars",
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the price-bar jobs.

    Timestamps are read and written in UTC, adaptive query execution re-plans joins
    and coalesces shuffle partitions at run time, and skewed join partitions are split.
    Without an explicit ``shuffle_partitions``, shuffles start from
    ``INITIAL_SHUFFLE_PARTITIONS`` (unless the cluster sets its own start) and
    adaptive execution merges them to about 64 MB each: large tables get enough
    partitions to fit executor memory, small ones are not spread thin.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if not shuffle_partitions and spark.conf.get(initial, None) is None:
        spark.conf.set(initial, str(INITIAL_SHUFFLE_PARTITIONS))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder under
    the system temp directory is created and registered; on a cluster the setting
    is required, since a machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="pricebars-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/pricebars-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and
    return it read back: cuts lineage for iterative jobs, and the table survives the
    loss of any executor."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
