"""The API's read jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars.operators import ingest as ing
from pricebars.operators import reads as rd
from pricebars.plans.clock import AS_OF
from pricebars.sources.tables import read_table


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    return rd.list_symbols(read_table(spark, root, "raw_prices"))


def configured_symbols(spark: SparkSession, root: str) -> DataFrame:
    return rd.configured_symbols(read_table(spark, root, "symbol_settings"))


def served_symbols(spark: SparkSession, root: str) -> DataFrame:
    return rd.served_symbols(read_table(spark, root, "symbol_settings"), read_table(spark, root, "raw_prices"))


def price_history(spark: SparkSession, root: str, as_of=AS_OF, days: int = rd.DEFAULT_DAYS,
                  symbols=None) -> DataFrame:
    start = rd.range_start(as_of, days)
    return rd.price_history(read_table(spark, root, "raw_prices", since=start), as_of, days, symbols)


def indicator_history(spark: SparkSession, root: str, as_of=AS_OF, days: int = rd.DEFAULT_DAYS,
                      symbols=None) -> DataFrame:
    start = rd.range_start(as_of, days)
    return rd.indicator_history(read_table(spark, root, "technical_indicators", since=start),
                                as_of, days, symbols)


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    return rd.latest_indicators(read_table(spark, root, "technical_indicators"),
                                read_table(spark, root, "raw_prices"))


def latest_for_symbol(spark: SparkSession, root: str, symbol: str = "oufel") -> DataFrame:
    return rd.latest_for_symbol(read_table(spark, root, "technical_indicators"),
                                read_table(spark, root, "raw_prices"), symbol)


def chart_series(spark: SparkSession, root: str, as_of=AS_OF, days: int = rd.DEFAULT_DAYS,
                 symbols=None) -> DataFrame:
    start = rd.range_start(as_of, days)
    return rd.chart_series(read_table(spark, root, "raw_prices", since=start),
                           read_table(spark, root, "technical_indicators", since=start),
                           as_of, days, symbols)


def rsi_extremes_latest(spark: SparkSession, root: str) -> DataFrame:
    return rd.rsi_extremes_latest(read_table(spark, root, "technical_indicators"),
                                  read_table(spark, root, "raw_prices"))


def indicator_staleness(spark: SparkSession, root: str) -> DataFrame:
    return rd.indicator_staleness(read_table(spark, root, "raw_prices"),
                                  read_table(spark, root, "technical_indicators"))


def missing_indicator_keys(spark: SparkSession, root: str) -> DataFrame:
    return rd.missing_indicator_keys(read_table(spark, root, "raw_prices"),
                                     read_table(spark, root, "technical_indicators"))


def config_vs_stored_symbols(spark: SparkSession, root: str) -> DataFrame:
    return rd.config_vs_stored_symbols(read_table(spark, root, "symbol_settings"),
                                       read_table(spark, root, "raw_prices"))


def ingest_fetch_plan(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ing.ingest_plan(read_table(spark, root, "symbol_settings"),
                           read_table(spark, root, "raw_prices"), as_of)


def indicator_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored indicator rows that disagree with the indicators of the current bars."""
    from pricebars.operators.indicators import compute_indicators
    from pricebars.plans.clock import NOW
    prices = read_table(spark, root, "raw_prices")
    return rd.indicator_drift(read_table(spark, root, "technical_indicators"), compute_indicators(prices, NOW))
