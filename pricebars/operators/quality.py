"""Data-quality checks over the stored bars.

The four report checks return ``(symbol, check_name, severity, affected_date,
detail)`` and read ``raw_prices`` as stored, without averaging repeated keys.
Symbols are compared case-sensitively throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.numeric import exact, plain_number

FINDING_COLUMNS = ["symbol", "check_name", "severity", "affected_date", "detail"]
GAP_MIN_DAYS = 3
ANOMALY_RATIO = 1.5
STALE_MAX_AGE = 2
SPIKE_PERIOD = 20
SPIKE_FACTOR = 10


def _is_weekday(d):
    # dayofweek: Sunday = 1 ... Saturday = 7
    return ~F.dayofweek(d).isin(1, 7)


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Monday-to-Friday dates between each symbol's first and last bar that have no
    bar. The calendar per symbol is bounded by its date span, and the stored keys
    are reduced map-side before the anti join."""
    keys = prices.select("symbol", "date").distinct()
    span = prices.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    calendar = (span.select("symbol", F.explode(F.sequence("_first", "_last")).alias("missing_date"))
                .where(_is_weekday(F.col("missing_date"))))
    return calendar.join(keys.withColumnRenamed("date", "missing_date"),
                         ["symbol", "missing_date"], "left_anti")


def gap_alerts(prices: DataFrame, more_than: int = GAP_MIN_DAYS) -> DataFrame:
    """Runs of calendar-consecutive missing weekdays longer than ``more_than``.

    A weekend always ends a run, so a finding is 4 or 5 days long. Runs are found
    as islands: consecutive dates share ``date - row_number``.
    """
    missing = missing_trading_days(prices)
    w = Window.partitionBy("symbol").orderBy("missing_date")
    islands = missing.withColumn("_island", F.date_sub("missing_date", F.row_number().over(w)))
    runs = (islands.groupBy("symbol", "_island")
            .agg(F.min("missing_date").alias("_from"), F.max("missing_date").alias("_to"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > more_than))
    detail = F.concat(F.lit("Missing trading dates from "), F.date_format("_from", "yyyy-MM-dd"),
                      F.lit(" to "), F.date_format("_to", "yyyy-MM-dd"),
                      F.lit(" ("), F.col("_n").cast("string"), F.lit(" consecutive days)"))
    return runs.select("symbol", F.lit("missing_date_gap").alias("check_name"),
                       F.lit("critical").alias("severity"), F.col("_from").alias("affected_date"),
                       detail.alias("detail"))


def is_anomalous(ratio: float = ANOMALY_RATIO) -> Column:
    """Whether a bar's prices can't be right. NULL when that can't be told."""
    c, h, lo = F.col("close"), F.col("high"), F.col("low")
    return (c <= 0) | (h < lo) | (c > h * F.lit(ratio))


def price_anomalies(prices: DataFrame, ratio: float = ANOMALY_RATIO) -> DataFrame:
    """One finding per stored row with ``close <= 0``, ``high < low`` or
    ``close > high * ratio``. ``close < low`` alone is not flagged."""
    c, h, lo = F.col("close"), F.col("high"), F.col("low")
    detail = F.concat(F.lit("close="), plain_number(c), F.lit(", high="), plain_number(h),
                      F.lit(", low="), plain_number(lo))
    return (prices.where(is_anomalous(ratio))
            .select("symbol", F.lit("price_anomaly").alias("check_name"),
                    F.lit("critical").alias("severity"), F.col("date").alias("affected_date"),
                    detail.alias("detail")))


def stale_symbols(prices: DataFrame, as_of, max_age: int = STALE_MAX_AGE) -> DataFrame:
    """Symbols whose newest bar is more than ``max_age`` calendar days before
    ``as_of``."""
    latest = prices.groupBy("symbol").agg(F.max("date").alias("_latest"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("_latest"))
    return (latest.withColumn("_age", age).where(F.col("_age") > max_age)
            .select("symbol", F.lit("stale_data").alias("check_name"),
                    F.lit("critical").alias("severity"), F.col("_latest").alias("affected_date"),
                    F.concat(F.lit("Latest row is "), F.col("_age").cast("string"),
                             F.lit(" days behind current_date")).alias("detail")))


def volume_spikes(prices: DataFrame, period: int = SPIKE_PERIOD, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Rows whose volume exceeds ``factor`` times the mean of a full ``period``-row
    frame (the row and the rows before it, in date, ingested_at, close order).

    The mean includes the row itself and needs ``period`` non-NULL volumes. The
    test runs on exact decimals: ``volume > factor * sum / period``.

    Exact copies of a row are collapsed map-side first. From the ``period``-th copy
    on, a copy's whole frame is copies, so all of them get the same answer: that copy
    is scanned for them all, and a finding is repeated for each.
    """
    cols = prices.columns
    copies = prices.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_copies"), F.lit(period)).cast("int"))))
    alike = F.when(F.col("_copy") == period, F.col("_copies") - period + 1).otherwise(1)
    w = (Window.partitionBy("symbol")
         .orderBy(F.col("date"), F.col("ingested_at").asc_nulls_first(), F.col("close").asc_nulls_first(),
                  *[F.col(c).asc_nulls_first() for c in ("open", "high", "low", "volume", "asset_type")],
                  F.col("_copy"))
         .rowsBetween(-(period - 1), 0))
    xv = exact("volume")
    rows = (rows.withColumn("_n", F.count("volume").over(w))
                .withColumn("_sum", F.sum(xv).over(w)))
    s = F.col("_sum")
    flagged = (F.col("_n") == period) & (s > 0) & (xv * F.lit(period) > s * F.lit(factor))
    mean2 = F.round(s / F.lit(period), 2)
    detail = F.concat(F.lit("volume="), plain_number(F.col("volume")),
                      F.lit(", avg_20d="), plain_number(mean2))
    return (rows.where(flagged).withColumn("_each", F.explode(F.sequence(F.lit(1), alike.cast("int"))))
            .select("symbol", F.lit("volume_spike").alias("check_name"),
                    F.lit("warning").alias("severity"), F.col("date").alias("affected_date"),
                    detail.alias("detail")))


def quality_findings(prices: DataFrame, as_of) -> DataFrame:
    """Gap, anomaly, staleness and spike findings together, repeats kept."""
    return (gap_alerts(prices)
            .unionByName(price_anomalies(prices))
            .unionByName(stale_symbols(prices, as_of))
            .unionByName(volume_spikes(prices)))


def quality_report(prices: DataFrame, as_of, run_id: str, now) -> DataFrame:
    """The quality step's rows: every finding stamped with the run id and check
    time. Each run appends all historical findings again."""
    f = quality_findings(prices, as_of)
    return f.select(F.lit(run_id).alias("run_id"), F.lit(now).cast("timestamp").alias("checked_at"),
                    *FINDING_COLUMNS)


def duplicate_bar_keys(prices: DataFrame) -> DataFrame:
    """Keys held by more than one row, with how far their closes disagree and
    whether all the rows are identical."""
    cols = prices.columns
    per_row = prices.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("symbol", "date").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_variants"),
        F.count_distinct("close").alias("distinct_closes"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"))
    return (per_key.where(F.col("rows") > 1)
            .select("symbol", "date", F.col("rows").cast("bigint"), "distinct_closes", "min_close",
                    "max_close", (F.col("_variants") == 1).alias("identical")))


def symbol_coverage(prices: DataFrame) -> DataFrame:
    """Per symbol: type, span, stored rows, distinct dates, missing weekdays and
    NULL closes."""
    base = prices.groupBy("symbol").agg(
        F.max("asset_type").alias("asset_type"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bar_rows"),
        F.count_distinct("date").alias("dates"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("null_closes"))
    gaps = missing_trading_days(prices).groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_weekdays"))
    out = base.join(gaps, "symbol", "left")
    return out.select("symbol", "asset_type", "first_date", "last_date", "bar_rows", "dates",
                      F.coalesce("missing_weekdays", F.lit(0)).cast("bigint").alias("missing_weekdays"),
                      "null_closes")


def ingest_lag_by_symbol(prices: DataFrame) -> DataFrame:
    """How many days after its trading date each symbol's bars were loaded."""
    stamped = F.col("ingested_at").isNotNull()
    lag = F.datediff(F.to_date("ingested_at"), F.col("date"))
    out = prices.groupBy("symbol").agg(
        F.count(F.when(stamped, 1)).alias("stamped_rows"),
        F.max(F.when(stamped, lag)).cast("bigint").alias("max_lag_days"),
        F.avg(F.when(stamped, lag)).cast("double").alias("mean_lag_days"),
        F.count(F.when(~stamped, 1)).alias("unstamped_rows"))
    return out.where(F.col("stamped_rows") > 0)


def changed_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Findings on one side only: 'new' after a change of the bars, or 'cleared' by it. A finding
    is told by symbol, check and date; its text may differ."""
    key = ["symbol", "check_name", "affected_date"]
    sides = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    found = sides.groupBy(*key).agg(F.max("severity").alias("severity"), F.bool_and("_after").alias("_new"),
                                    F.bool_or("_after").alias("_stays"))
    change = F.when(F.col("_new"), "new").when(~F.col("_stays"), "cleared")
    return found.withColumn("change", change).where("change is not null").select(
        "symbol", "check_name", "severity", "affected_date", "change")
