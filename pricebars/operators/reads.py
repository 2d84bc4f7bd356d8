"""The API's reads, as DataFrame functions: symbol lists, histories, the latest
snapshot view and the dashboard's chart series.

Symbol arguments are upper-cased and then matched exactly, so stored lower-case
symbols are never matched by name. ``days`` must lie in 1..1825; ``days=N``
returns ``date >= as_of - N`` (N + 1 dates, no upper bound).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.functions.ordering import with_position
from pricebars.functions.text import strip
from pricebars.operators.indicators import trend_signal
from pricebars.schemas import INDICATOR_COLUMNS

MIN_DAYS, MAX_DAYS, DEFAULT_DAYS = 1, 1825, 90
PRICE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]


def check_days(days: int) -> int:
    if not isinstance(days, int) or isinstance(days, bool) or not MIN_DAYS <= days <= MAX_DAYS:
        raise ValueError(f"days must be an integer from {MIN_DAYS} to {MAX_DAYS}, got {days!r}")
    return days


def range_start(as_of, days: int) -> _dt.date:
    as_of = _dt.date.fromisoformat(str(as_of)[:10])
    return as_of - _dt.timedelta(days=check_days(days))


def _symbol_filter(df: DataFrame, symbols) -> DataFrame:
    if symbols is None:
        return df
    if isinstance(symbols, str):
        symbols = [symbols]
    wanted = sorted({s.upper() for s in symbols})
    return df.where(F.col("symbol").isin(wanted))


def list_symbols(prices: DataFrame) -> DataFrame:
    """Distinct stored (symbol, asset_type) pairs with their 1-based position by
    type, then symbol (code-point order, so crypto comes first)."""
    pairs = prices.select("symbol", "asset_type").distinct()
    out = with_position(pairs, [F.col("asset_type"), F.col("symbol")])
    return out.select("ord", "symbol", "asset_type")


def configured_symbols(settings: DataFrame) -> DataFrame:
    """The configured list: entries trimmed, upper-cased, blanks dropped, one row
    per symbol and type, all stocks first, then crypto, each in code-point order."""
    s = F.upper(strip("symbol"))
    pairs = (settings.select(s.alias("symbol"), "asset_type").where(F.col("symbol") != "")
             .distinct())
    stocks_first = F.when(F.col("asset_type") == "stock", 0).otherwise(1)
    out = with_position(pairs, [stocks_first, F.col("asset_type"), F.col("symbol")])
    return out.select("ord", "symbol", "asset_type")


def served_symbols(settings: DataFrame, prices: DataFrame) -> DataFrame:
    """The list the API serves: the configured symbols if there are any, else the stored
    ones. The two are never mixed."""
    configured = configured_symbols(settings)
    return configured if configured.take(1) else list_symbols(prices)


def price_history(prices: DataFrame, as_of, days: int = DEFAULT_DAYS, symbols=None) -> DataFrame:
    """Bars of the requested symbols with ``date >= as_of - days``, by symbol and
    date. The date bound is a plain comparison so it reaches the Parquet scan."""
    start = range_start(as_of, days)
    x = _symbol_filter(prices.where(F.col("date") >= F.lit(start)), symbols)
    return x.select(*PRICE_COLUMNS).orderBy("symbol", "date")


def indicator_history(indicators: DataFrame, as_of, days: int = DEFAULT_DAYS, symbols=None) -> DataFrame:
    """Stored indicator rows for the same range, NULLs and repeats kept."""
    start = range_start(as_of, days)
    x = _symbol_filter(indicators.where(F.col("date") >= F.lit(start)), symbols)
    return x.select("symbol", "date", *INDICATOR_COLUMNS).orderBy("symbol", "date")


LATEST_COLUMNS = (["symbol", "date", "asset_type", "latest_close", "latest_volume"]
                  + INDICATOR_COLUMNS + ["trend_signal", "calculated_at"])


def latest_indicators(indicators: DataFrame, prices: DataFrame) -> DataFrame:
    """Each symbol's newest stored indicator date, every stored row on it paired
    with every bar of that symbol and date, labelled with the trend rule."""
    newest = indicators.groupBy("symbol").agg(F.max("date").alias("date"))
    latest = indicators.join(newest, ["symbol", "date"], "left_semi")
    bars = prices.join(newest, ["symbol", "date"], "left_semi").select(
        "symbol", "date", "asset_type", F.col("close").alias("latest_close"),
        F.col("volume").alias("latest_volume"))
    out = latest.join(bars, ["symbol", "date"], "inner")
    out = out.withColumn("trend_signal", trend_signal(F.col("latest_close"), F.col("sma_20"), F.col("sma_50")))
    return out.select(*LATEST_COLUMNS)


def latest_for_symbol(indicators: DataFrame, prices: DataFrame, symbol: str) -> DataFrame:
    """The latest snapshot of one symbol (upper-cased), at most one row."""
    wanted = symbol.upper()
    x = latest_indicators(indicators.where(F.col("symbol") == wanted),
                          prices.where(F.col("symbol") == wanted))
    return x.limit(1)


def chart_series(prices: DataFrame, indicators: DataFrame, as_of, days: int = DEFAULT_DAYS,
                 symbols=None) -> DataFrame:
    """Price rows left-joined to the same day's stored indicators, with the last
    close in range and whether any paired row has an RSI.

    Both are aggregates per symbol that join the rows afterwards, so no symbol's rows meet in one task.
    """
    start = range_start(as_of, days)
    p = _symbol_filter(prices.where(F.col("date") >= F.lit(start)), symbols).select(*PRICE_COLUMNS)
    i = _symbol_filter(indicators.where(F.col("date") >= F.lit(start)), symbols).select(
        "symbol", "date", *INDICATOR_COLUMNS)
    last = p.groupBy("symbol").agg(F.max(F.struct("date", "close")).getField("close").alias("last_close"))
    rated = i.where("rsi_14 is not null").join(p, ["symbol", "date"], "left_semi").select("symbol", F.lit(True).alias("_rated")).distinct()
    ends = last.join(rated, "symbol", "left").withColumn("has_rsi", F.col("_rated").isNotNull())
    x = p.join(i, ["symbol", "date"], "left").join(ends, "symbol")
    return x.select(*PRICE_COLUMNS, *INDICATOR_COLUMNS, "last_close", "has_rsi")


def rsi_extremes_latest(indicators: DataFrame, prices: DataFrame, high: float = 70.0,
                        low: float = 30.0) -> DataFrame:
    """Latest snapshots whose RSI lies above ``high`` or below ``low``."""
    x = latest_indicators(indicators, prices).where(F.col("rsi_14").isNotNull())
    r = F.col("rsi_14")
    zone = F.when(r > high, F.lit("overbought")).when(r < low, F.lit("oversold"))
    return (x.withColumn("zone", zone).where(F.col("zone").isNotNull())
            .select("symbol", "date", "rsi_14", "latest_close", "zone"))


def indicator_staleness(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Symbols whose newest indicator row is older than their newest bar, or
    missing."""
    bars = prices.groupBy("symbol").agg(F.max("date").alias("last_bar"))
    ind = indicators.groupBy("symbol").agg(F.max("date").alias("last_indicator"))
    x = bars.join(ind, "symbol", "left")
    lag = F.datediff("last_bar", "last_indicator")
    return (x.where(F.col("last_indicator").isNull() | (F.col("last_indicator") < F.col("last_bar")))
            .select("symbol", "last_bar", "last_indicator", lag.cast("int").alias("lag_days")))


def missing_indicator_keys(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Bar keys with no indicator row ('no_indicator') and indicator keys with no
    bar ('no_bar')."""
    bar_keys = prices.select("symbol", "date").distinct()
    ind_keys = indicators.select("symbol", "date").distinct()
    no_ind = bar_keys.join(ind_keys, ["symbol", "date"], "left_anti").withColumn("side", F.lit("no_indicator"))
    no_bar = ind_keys.join(bar_keys, ["symbol", "date"], "left_anti").withColumn("side", F.lit("no_bar"))
    return no_ind.unionByName(no_bar)


def configured_lookup(settings: DataFrame) -> DataFrame:
    """Configured entries as the loader looks them up: trimmed, blanks dropped,
    one row per (asset_type, entry); stocks keep their case, coin ids are
    upper-cased."""
    entry = strip("symbol")
    x = settings.select("asset_type", entry.alias("entry")).where(F.col("entry") != "").distinct()
    lookup = F.when(F.col("asset_type") == "crypto", F.upper("entry")).otherwise(F.col("entry"))
    return x.withColumn("symbol", lookup)


def config_vs_stored_symbols(settings: DataFrame, prices: DataFrame) -> DataFrame:
    """Configured symbols with no bars ('not_stored') and stored symbols no entry
    looks up ('not_configured')."""
    configured = configured_lookup(settings).select("symbol").distinct()
    stored = prices.select("symbol").distinct()
    a = configured.join(stored, "symbol", "left_anti").withColumn("side", F.lit("not_stored"))
    b = stored.join(configured, "symbol", "left_anti").withColumn("side", F.lit("not_configured"))
    return a.unionByName(b)


def indicator_drift(indicators: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored indicator rows whose values differ from a fresh computation over the
    current bars: the key, the names of the differing columns (NULL against a value
    differs) and how many there are. Keys missing on either side are left to
    ``missing_indicator_keys``."""
    f = fresh.select("symbol", "date", *[F.col(c).alias(f"_new_{c}") for c in INDICATOR_COLUMNS])
    x = indicators.join(f, ["symbol", "date"], "inner")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in INDICATOR_COLUMNS]))
    return (x.withColumn("changed", changed).where(F.size("changed") > 0)
            .select("symbol", "date", "changed", F.size("changed").alias("changed_count")))


def period_bars(bars: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of daily ones (one per symbol and date): first open,
    last close, greatest high, least low and total volume, each over the days that have one, and the
    number of days. The period still running comes with the days it has."""
    def present(c: str):
        return F.when(F.col(c).isNotNull(), F.col("date"))

    periods = F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("start")) for p in ("week", "month")]))
    return bars.select("*", periods).groupBy("symbol", "period", "start").agg(
        F.min_by("open", present("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", present("close")).alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("days"))
