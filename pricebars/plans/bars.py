"""Indicator jobs over the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators import indicators as ind
from pricebars.operators import reads as rd
from pricebars.operators.ingest import repair_bars
from pricebars.operators.merge import merge_indicators as merge_columns
from pricebars.plans.clock import NOW
from pricebars.sources.tables import read_table

MOVING_AVERAGE_COLUMNS = ["sma_20", "sma_50", "sma_200", "ema_12", "ema_26"]


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_prices")


def daily_close(spark: SparkSession, root: str) -> DataFrame:
    return ind.daily_close(_prices(spark, root))


def sma(spark: SparkSession, root: str) -> DataFrame:
    return ind.sma(_prices(spark, root))


def ema(spark: SparkSession, root: str) -> DataFrame:
    return ind.ema(_prices(spark, root))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return ind.rsi(_prices(spark, root))


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ind.macd(_prices(spark, root))


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger(_prices(spark, root))


def compute_indicators(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    return ind.compute_indicators(_prices(spark, root), now)


def latest_trend(spark: SparkSession, root: str) -> DataFrame:
    return ind.latest_trend(_prices(spark, root))


def trend_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    return ind.trend_breadth_daily(_prices(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return ind.daily_returns(_prices(spark, root))


def macd_crossovers(spark: SparkSession, root: str) -> DataFrame:
    return ind.macd_crossovers(_prices(spark, root))


def bollinger_breakouts(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger_breakouts(_prices(spark, root))


def macd_on_stored(spark: SparkSession, root: str) -> DataFrame:
    return ind.macd_on_stored(read_table(spark, root, "technical_indicators"))


def ema_continue_from_stored(spark: SparkSession, root: str) -> DataFrame:
    return ind.ema_continue_from_stored(read_table(spark, root, "technical_indicators"), _prices(spark, root))


def moving_average_update(prices: DataFrame) -> DataFrame:
    """The moving-average step's update: SMA and EMA columns for every key."""
    closes = ind.daily_close(prices)
    x = ind.with_ema(ind.with_sma(closes), ind.EMA_PERIODS)
    return x.select("symbol", "date", *MOVING_AVERAGE_COLUMNS)


def merge_indicators(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """The moving-average merge applied to the stored indicator table."""
    target = read_table(spark, root, "technical_indicators")
    return merge_columns(target, moving_average_update(_prices(spark, root)), MOVING_AVERAGE_COLUMNS, now)


def approx_volume_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of each symbol's stored volume
    (repeated rows counted), from a mergeable quantile sketch."""
    p = _prices(spark, root).where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.95, 0.99], accuracy)
    return (p.groupBy("symbol").agg(q.alias("_q"))
            .select("symbol", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def learn_next_day_direction(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of whether each symbol's next close rises."""
    from pricebars.operators.learning import learn_next_day_direction as learn
    return learn(_prices(spark, root))


def backtest_trend_rule(spark: SparkSession, root: str) -> DataFrame:
    return ind.backtest_trend_rule(read_table(spark, root, "raw_prices"))


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars, from one bar per upper-case symbol and date."""
    return rd.period_bars(repair_bars(_prices(spark, root)).where("not set_aside"))


def symbol_correlations(spark: SparkSession, root: str) -> DataFrame:
    return ind.symbol_correlations(_prices(spark, root))
