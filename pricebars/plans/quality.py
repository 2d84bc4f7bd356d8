"""Data-quality jobs over the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars.operators import quality as q
from pricebars.plans.clock import AS_OF, NOW, RUN_ID
from pricebars.sources.tables import read_table


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_prices")


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    return q.missing_trading_days(_prices(spark, root))


def gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    return q.gap_alerts(_prices(spark, root))


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return q.price_anomalies(_prices(spark, root))


def stale_symbols(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return q.stale_symbols(_prices(spark, root), as_of)


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    return q.volume_spikes(_prices(spark, root))


def quality_report(spark: SparkSession, root: str, as_of=AS_OF, run_id=RUN_ID, now=NOW) -> DataFrame:
    return q.quality_report(_prices(spark, root), as_of, run_id, now)


def duplicate_bar_keys(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_bar_keys(_prices(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    return q.symbol_coverage(_prices(spark, root))


def ingest_lag_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return q.ingest_lag_by_symbol(_prices(spark, root))
