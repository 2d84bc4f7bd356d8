"""Global positions without funnelling rows through one task.

A window with no partition key moves every row into a single task. Instead the
rows are range-sorted across partitions, each row takes its index inside its
partition, and the per-partition counts (one small row per partition) give the
offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[Column], name: str = "ord") -> DataFrame:
    """Add a 1-based position column following ``order`` over the whole frame.

    ``order`` must be a total order on the rows (unique sort keys) for the
    positions to be reproducible.
    """
    # A fixed partition count keeps partition ids identical in both branches below.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = sorted_df.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return (out.withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("int"))
            .drop("_pid", "_mid", "_idx", "_off"))
