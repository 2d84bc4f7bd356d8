"""Every state that a bar has had, so that past alerts and backtests can be checked against what
was known then.

A version is opened by a bar's first state and by each state that differs from the one before it,
where NULL equals NULL only. A value that comes back later opens a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators.ingest import BAR_COLUMNS, KEY, VALUE_COLUMNS
from pricebars.schemas import BAR_VERSIONS

VERSION_COLUMNS = [f.name for f in BAR_VERSIONS.fields]


def first_versions(prices: DataFrame) -> DataFrame:
    """The versions of stored bars. Rows of one key are its states in the order of their loads (NULL
    first), then by their values. Exact copies are dropped before they are sorted."""
    w = Window.partitionBy(*KEY).orderBy("ingested_at", "close", "volume", "high", "low", "open", "asset_type")
    states = prices.select(*BAR_COLUMNS).distinct().withColumn("_now", F.struct(*VALUE_COLUMNS))
    opened = states.withColumn("_before", F.lag("_now").over(w)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return (opened.withColumn("version", F.row_number().over(w)).withColumn("current", F.lead("date").over(w).isNull())
            .withColumnRenamed("ingested_at", "known_from").select(*VERSION_COLUMNS))


def add_versions(versions: DataFrame, batch: DataFrame) -> DataFrame:
    """``versions`` after a load of ``batch`` (one bar per key). A bar equal to the current version
    of its key adds nothing, so a repeated load changes nothing."""
    new = batch.select(*KEY, F.struct(*VALUE_COLUMNS).alias("_new"), F.col("ingested_at").alias("_loaded"))
    old = versions.withColumn("_now", F.struct(*VALUE_COLUMNS)).join(new, KEY, "left")
    old = old.withColumn("_ends", F.col("current") & F.col("_new").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_new")))
    kept = old.withColumn("current", F.col("current") & ~F.col("_ends")).select(*VERSION_COLUMNS)

    def opened(rows: DataFrame, version) -> DataFrame:
        values = [F.col(f"_new.{c}").alias(c) for c in VALUE_COLUMNS]
        return rows.select(*KEY, version.cast("int").alias("version"), *values, F.col("_loaded").alias("known_from"),
                           F.lit(True).alias("current")).select(*VERSION_COLUMNS)

    unseen = new.join(versions.select(*KEY).distinct(), KEY, "left_anti")
    return kept.unionByName(opened(old.where("_ends"), F.col("version") + 1)).unionByName(opened(unseen, F.lit(1)))


def bars_as_of(versions: DataFrame, when) -> DataFrame:
    """The bar table as it was known at ``when``, one row per key with the stamp of its first load."""
    known = versions.where(F.col("known_from").isNull() | (F.col("known_from") <= F.lit(when).cast("timestamp")))
    last = known.groupBy(*KEY).agg(F.max_by(F.struct(*VALUE_COLUMNS), "version").alias("_v"),
                                   F.min_by("known_from", "version").alias("ingested_at"))
    return last.select(*KEY, "_v.*", "ingested_at").select(*BAR_COLUMNS)
