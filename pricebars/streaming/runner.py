"""Running a stream to completion and keeping per-batch state folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A landing folder of Parquet files as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed every available micro-batch to ``handle(batch, batch_id)`` and stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_updates(changes: DataFrame, folder: str, checkpoint: str, key: list[str]) -> None:
    """Write what each micro-batch changes to a version of its own below ``folder``, one row for each
    ``key``. The state behind ``changes`` lives in RocksDB beside the checkpoint, so what a batch
    costs depends on its rows and not on all that were seen."""
    spark = changes.sparkSession
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        query = (changes.writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: write_version(df.dropDuplicates(key), folder, batch_id))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows as ``{folder}/batch_id=<id>``, replacing an earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def read_versions(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written by earlier batches (all batches when ``before`` is None)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    if before is not None and before <= 0:
        # Nothing precedes the first batch, and its folder may not exist yet.
        return spark.createDataFrame([], full)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(folder)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df


def latest_version(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest batch that wrote each key."""
    newest = df.groupBy(*key).agg(F.max(BATCH).alias("_newest"))
    return (df.join(newest, key).where(F.col(BATCH) == F.col("_newest"))
            .drop("_newest"))
