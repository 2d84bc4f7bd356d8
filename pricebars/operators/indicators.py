"""Technical indicators over keyed daily series.

A series is one symbol's rows ordered by date; a period is a row, not a calendar
day. Every indicator reads ``daily_close``: one close per (symbol, date), the mean
of that key's stored closes. After that step a symbol holds at most one row per
calendar day, so a whole series always fits in one task (a century is 36,525
rows), which is what lets the recursive averages run as one ordered scan per
symbol.

Plan shape: one partial aggregation for the daily close, one shuffle by symbol,
then every window of every indicator over that single partitioning, and the
recursive averages as a grouped Arrow scan on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.numeric import EXACT_DECIMAL, exact, rnd, rnd_decimal
from pricebars.operators import scans
from pricebars.operators.correlations import make_block_correlations
from pricebars.schemas import INDICATOR_COLUMNS

SMA_PERIODS = (20, 50, 200)
EMA_PERIODS = (12, 26)
RSI_PERIOD = 14
BB_PERIOD = 20
LEAST_MOVE = 1e-9  # returns that differ by less count as equal
BLOCK = 512  # symbols that are compared with as many others at a time
BB_WIDTH = 2.0


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("date")


def _by_symbol_nonnull():
    # RSI and Bollinger skip NULL closes: partitioning by the NULL flag as well keeps
    # them on the same hash partitioning as the symbol windows (no new shuffle).
    return Window.partitionBy("symbol", "_null_close").orderBy("date")


def _last(window, n: int):
    return window.rowsBetween(-(n - 1), 0)


def daily_close(prices: DataFrame, drop_null: bool = False) -> DataFrame:
    """One close per (symbol, date): the mean of the key's non-NULL closes (a row
    stored twice counts twice), NULL when all are NULL. ``drop_null`` keeps only
    keys with a close, as RSI and Bollinger read them."""
    out = prices.groupBy("symbol", "date").agg(F.avg("close").alias("close"))
    if drop_null:
        out = out.where(F.col("close").isNotNull())
    return out


def with_sma(closes: DataFrame, periods=SMA_PERIODS) -> DataFrame:
    """Append ``sma_<n>``: the exact mean of the non-NULL closes among the row and
    the n-1 rows before it, rounded half away from zero to 4 places.

    Sums are exact decimals taken as differences of one running sum per symbol
    (``sum[i] - sum[i-n]``), so every row costs the same whatever ``n`` is, and the
    rounding sees the true mean.
    """
    w = _by_symbol()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    x = (closes.withColumn("_sum", F.coalesce(F.sum(exact("close")).over(running), F.lit(0).cast(EXACT_DECIMAL)))
               .withColumn("_cnt", F.count("close").over(running)))
    for n in periods:
        frame_sum = F.col("_sum") - F.coalesce(F.lag("_sum", n).over(w), F.lit(0).cast(EXACT_DECIMAL))
        frame_cnt = F.col("_cnt") - F.coalesce(F.lag("_cnt", n).over(w), F.lit(0))
        x = x.withColumn(f"sma_{n}", F.when(frame_cnt > 0, rnd_decimal(frame_sum / frame_cnt, 4)))
    return x.drop("_sum", "_cnt")


def _with_nonnull_windows(closes: DataFrame, rsi_period: int, bb_period: int, bb_width: float) -> DataFrame:
    """RSI and Bollinger columns over the non-NULL closes of each symbol, NULL on
    rows whose close is NULL."""
    c = F.col("close")
    x = closes.withColumn("_null_close", c.isNull())
    x = x.withColumn("_chg", c - F.lag("close").over(_by_symbol_nonnull()))
    chg = F.col("_chg")
    gain = F.when(chg.isNotNull(), F.greatest(chg, F.lit(0.0)))
    loss = F.when(chg.isNotNull(), F.greatest(-chg, F.lit(0.0)))
    rsi_w = _last(_by_symbol_nonnull(), rsi_period)
    bb_w = _last(_by_symbol_nonnull(), bb_period)
    x = (x.withColumn("_g", F.avg(gain).over(rsi_w))
          .withColumn("_l", F.avg(loss).over(rsi_w))
          .withColumn("_mu", F.avg(c).over(bb_w))
          .withColumn("_sd", F.stddev_pop(c).over(bb_w)))
    g, lo = F.col("_g"), F.col("_l")
    rsi = (F.when(c.isNull() | chg.isNull(), F.lit(None).cast("double"))
           .when(lo == 0, F.lit(100.0))
           .otherwise(rnd(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo), 2)))
    upper = rnd(F.col("_mu") + F.lit(bb_width) * F.col("_sd"), 4)
    lower = rnd(F.col("_mu") - F.lit(bb_width) * F.col("_sd"), 4)
    x = (x.withColumn(f"rsi_{rsi_period}", rsi)
          .withColumn("bb_upper", F.when(c.isNotNull(), upper))
          .withColumn("bb_lower", F.when(c.isNotNull(), lower)))
    return x.drop("_null_close", "_chg", "_g", "_l", "_mu", "_sd")


def _arrow_schema(df: DataFrame, extra: list[str]) -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return ", ".join(fields + [f"`{c}` double" for c in extra])


def with_ema(closes: DataFrame, periods=EMA_PERIODS, with_macd: bool = False) -> DataFrame:
    """Append ``ema_<n>`` (and the MACD columns when ``with_macd``) by one ordered
    scan per symbol. ``e[1] = close[1]``; later ``e = rnd(a*close + (1-a)*e_prev, 6)``
    with ``a = 2/(n+1)``; a NULL close ends the series."""
    extra = [f"ema_{n}" for n in periods]
    if with_macd:
        extra += ["macd", "macd_signal", "macd_histogram"]
    scan = scans.make_ema_macd_scan(tuple(periods), with_macd)
    return closes.groupBy("symbol").applyInArrow(scan, _arrow_schema(closes, extra))


def sma(prices: DataFrame, periods=SMA_PERIODS) -> DataFrame:
    return with_sma(daily_close(prices), periods).select(
        "symbol", "date", *[f"sma_{n}" for n in periods])


def ema(prices: DataFrame, periods=EMA_PERIODS) -> DataFrame:
    return with_ema(daily_close(prices), periods).select(
        "symbol", "date", *[f"ema_{n}" for n in periods])


def rsi(prices: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Cutler's RSI over non-NULL daily closes: plain means of gains and losses
    over the last ``period`` changes; 100 when there is no loss."""
    x = _with_nonnull_windows(daily_close(prices, drop_null=True), period, BB_PERIOD, BB_WIDTH)
    return x.select("symbol", "date", f"rsi_{period}")


def macd(prices: DataFrame) -> DataFrame:
    """MACD line, signal and histogram on the keys where both averages exist."""
    x = with_ema(daily_close(prices), EMA_PERIODS, with_macd=True)
    return (x.where(F.col("macd").isNotNull())
            .select("symbol", "date", "macd", "macd_signal", "macd_histogram"))


def bollinger(prices: DataFrame, period: int = BB_PERIOD, width: float = BB_WIDTH) -> DataFrame:
    """Mean plus and minus ``width`` population standard deviations over the last
    ``period`` non-NULL closes, 4 places; the mean is not rounded first."""
    x = _with_nonnull_windows(daily_close(prices, drop_null=True), RSI_PERIOD, period, width)
    return x.select("symbol", "date", "bb_upper", "bb_lower")


def indicator_frame(prices: DataFrame) -> DataFrame:
    """All eleven indicators plus the daily close, one row per daily-close key."""
    x = with_sma(daily_close(prices))
    x = _with_nonnull_windows(x, RSI_PERIOD, BB_PERIOD, BB_WIDTH)
    return with_ema(x, EMA_PERIODS, with_macd=True)


def compute_indicators(prices: DataFrame, now) -> DataFrame:
    """A fresh indicator table: what the four indicator merges leave in an empty
    table, stamped ``calculated_at = now``."""
    return (indicator_frame(prices)
            .withColumn("calculated_at", F.lit(now).cast("timestamp"))
            .select("symbol", "date", *INDICATOR_COLUMNS, "calculated_at"))


def trend_signal(close: Column, sma_20: Column, sma_50: Column) -> Column:
    """'bullish' when close > sma_20 > sma_50, 'bearish' when close < sma_20 <
    sma_50, else 'neutral' (NULLs and ties included)."""
    return (F.when((close > sma_20) & (sma_20 > sma_50), F.lit("bullish"))
            .when((close < sma_20) & (sma_20 < sma_50), F.lit("bearish"))
            .otherwise(F.lit("neutral")))


def trend_by_key(prices: DataFrame) -> DataFrame:
    x = with_sma(daily_close(prices), (20, 50))
    return x.withColumn("trend_signal", trend_signal(F.col("close"), F.col("sma_20"), F.col("sma_50")))


def latest_trend(prices: DataFrame) -> DataFrame:
    """Trend at each symbol's last bar, computed from the bars themselves."""
    x = trend_by_key(prices)
    last = x.groupBy("symbol").agg(
        F.max_by(F.struct("date", "close", "sma_20", "sma_50", "trend_signal"), F.col("date")).alias("r"))
    return last.select("symbol", "r.date", "r.close", "r.sma_20", "r.sma_50", "r.trend_signal")


def trend_breadth_daily(prices: DataFrame) -> DataFrame:
    """Per date, how many symbols are bullish, bearish or neutral."""
    x = trend_by_key(prices)
    t = F.col("trend_signal")
    return x.groupBy("date").agg(
        F.count(F.when(t == "bullish", 1)).alias("bullish"),
        F.count(F.when(t == "bearish", 1)).alias("bearish"),
        F.count(F.when(t == "neutral", 1)).alias("neutral"),
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Close-to-close returns over non-NULL daily closes; NULL when the previous
    close is 0."""
    x = daily_close(prices, drop_null=True)
    x = (x.withColumn("prev_date", F.lag("date").over(_by_symbol()))
          .withColumn("prev_close", F.lag("close").over(_by_symbol())))
    x = x.where(F.col("prev_date").isNotNull())
    ret = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - F.lit(1.0))
    return x.select("symbol", "date", "prev_date", "close", "prev_close", ret.alias("ret"))


def macd_crossovers(prices: DataFrame) -> DataFrame:
    """Dates where the MACD histogram changes sign between consecutive rows that
    have one: 'bullish' from below 0 to above, 'bearish' from above to below."""
    x = indicator_frame(prices).where(F.col("macd_histogram").isNotNull())
    x = x.withColumn("_prev", F.lag("macd_histogram").over(_by_symbol()))
    h, p = F.col("macd_histogram"), F.col("_prev")
    direction = (F.when((p < 0) & (h > 0), F.lit("bullish"))
                 .when((p > 0) & (h < 0), F.lit("bearish")))
    return (x.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("symbol", "date", "direction", "macd_histogram"))


def bollinger_breakouts(prices: DataFrame) -> DataFrame:
    """Days on which the daily close lies above the upper or below the lower band."""
    x = indicator_frame(prices).where(F.col("close").isNotNull())
    c = F.col("close")
    side = (F.when(c > F.col("bb_upper"), F.lit("above"))
            .when(c < F.col("bb_lower"), F.lit("below")))
    return (x.withColumn("side", side).where(F.col("side").isNotNull())
            .select("symbol", "date", "close", "bb_upper", "bb_lower", "side"))


def macd_on_stored(indicators: DataFrame) -> DataFrame:
    """The scheduled MACD step: the MACD recurrence over the averages stored in the
    indicator table (rows with both averages, stored rows without a bar included).

    Exact copies of a stored row are scanned once and fanned out again, so a key
    stored many times never inflates a symbol's scan.
    """
    rows = indicators.where(F.col("ema_12").isNotNull() & F.col("ema_26").isNotNull())
    distinct = rows.groupBy("symbol", "date", "ema_12", "ema_26").agg(F.count(F.lit(1)).alias("_copies"))
    schema = _arrow_schema(distinct, ["macd", "macd_signal", "macd_histogram"])
    out = distinct.groupBy("symbol").applyInArrow(scans.macd_from_stored_scan, schema)
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return out.select("symbol", "date", "macd", "macd_signal", "macd_histogram")


def ema_continue_from_stored(indicators: DataFrame, prices: DataFrame, periods=EMA_PERIODS) -> DataFrame:
    """Extend the exponential averages from the last stored values over newer bars.

    The seed of ``ema_<n>`` is its value on the symbol's latest stored date where
    it is non-NULL (latest ``calculated_at``, then largest value, among several
    rows). Output rows are the daily-close keys after the earlier seed date, or
    every key of a symbol with no seed.
    """
    seeds = None
    for n in periods:
        col = f"ema_{n}"
        s = (indicators.where(F.col(col).isNotNull())
             .groupBy("symbol")
             .agg(F.max_by(F.struct(F.col("date"), F.col(col)),
                           F.struct(F.col("date"), F.col("calculated_at"), F.col(col))).alias("_s"))
             .select("symbol", F.col("_s.date").alias(f"seed_date_{n}"), F.col(f"_s.{col}").alias(f"seed_{n}")))
        seeds = s if seeds is None else seeds.join(s, "symbol", "full_outer")
    first_seed = F.least(*[F.col(f"seed_date_{n}") for n in periods])
    # An average without a seed needs the whole history; otherwise old bars are left unread.
    complete = F.lit(True)
    for n in periods:
        complete = complete & F.col(f"seed_date_{n}").isNotNull()
    known = seeds.where(complete).select("symbol", first_seed.alias("_from"))
    newer = prices.join(known, "symbol", "left").where(F.col("_from").isNull() | (F.col("date") > F.col("_from")))
    x = daily_close(newer).join(seeds, "symbol", "left")
    out = x.groupBy("symbol").applyInArrow(
        scans.make_continue_scan(tuple(periods)),
        _arrow_schema(x, [f"ema_{n}" for n in periods]))
    keep = first_seed.isNull() | (F.col("date") > first_seed)
    return out.where(keep).select("symbol", "date", *[f"ema_{n}" for n in periods])


RSI_HIGH, RSI_LOW = 70, 30


def newest_signals(prices: DataFrame) -> DataFrame:
    """What each symbol's newest bar signals, as ``(symbol, date, alert)``: a MACD crossover, a close
    outside the Bollinger bands, or an RSI beyond the guide lines. A symbol has several rows or none."""
    w = _by_symbol()
    x = indicator_frame(prices)
    x = (x.withColumn("_prev", F.last("macd_histogram", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
          .withColumn("_next", F.lead("date").over(w)).where(F.col("_next").isNull()))
    h, p, c, rsi_ = F.col("macd_histogram"), F.col("_prev"), F.col("close"), F.col(f"rsi_{RSI_PERIOD}")
    alerts = F.array_compact(F.array(
        F.when((p < 0) & (h > 0), "macd_bullish").when((p > 0) & (h < 0), "macd_bearish"),
        F.when(c > F.col("bb_upper"), "above_band").when(c < F.col("bb_lower"), "below_band"),
        F.when(rsi_ > RSI_HIGH, "overbought").when(rsi_ < RSI_LOW, "oversold")))
    return x.select("symbol", "date", F.explode(alerts).alias("alert"))


def backtest_trend_rule(prices: DataFrame) -> DataFrame:
    """What holding each symbol only after a 'bullish' close would have earned, against always
    holding it.

    Steps go from one positive daily close to the next; one is held when the label before it is
    'bullish'. ``low_to_peak`` is the lowest ratio of the rule's value to its highest value so far.
    Labels and products look back only, so later bars change no earlier step.
    """
    w = _by_symbol()
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    x = trend_by_key(prices).where(F.col("close") > 0)
    x = (x.withColumn("_growth", F.col("close") / F.lag("close").over(w))
          .withColumn("_held", F.lag("trend_signal").over(w) == "bullish"))
    x = (x.withColumn("_value", F.coalesce(F.product(F.when(F.col("_held"), F.col("_growth"))).over(so_far), F.lit(1.0)))
          .withColumn("_entry", F.col("_held") & ~F.coalesce(F.lag("_held").over(w), F.lit(False))))
    x = x.withColumn("_peak", F.greatest(F.max("_value").over(so_far), F.lit(1.0)))
    return (x.groupBy("symbol").agg(
        F.count("_held").alias("steps"), F.count_if("_held").alias("held_steps"), F.count_if("_entry").alias("entries"),
        F.max_by("_value", "date").alias("rule_growth"),
        (F.max_by("close", "date") / F.min_by("close", "date")).alias("hold_growth"),
        F.min(F.col("_value") / F.col("_peak")).alias("low_to_peak")).where("steps > 0"))


def symbol_correlations(prices: DataFrame) -> DataFrame:
    """The Pearson correlation of returns for every two symbols with at least two spans in common.

    A return belongs to the span from the date before it to its own, and only returns over the same
    span are compared: a stock's from Friday to Monday never meets a coin's from Sunday to Monday.
    NULL when one of the two had the same return all along. Symbols are dealt into blocks, and each
    two blocks are compared by one task as matrices: what moves is every series once for each block,
    not a row for each two returns.
    """
    closes = daily_close(prices).where("close > 0 and symbol is not null")
    before = {c: F.lag(c).over(_by_symbol()) for c in ("date", "close")}
    returns = closes.select("symbol", F.unix_date("date").alias("to"), F.unix_date(before["date"]).alias("from"),
                            (F.col("close") / before["close"] - 1).alias("r")).where(F.col("from").isNotNull())
    span = F.col("to").cast("long") * 2 ** 32 + F.col("from")
    series = returns.groupBy("symbol").agg(F.collect_list(F.struct(span.alias("span"), "r")).alias("_s"))
    blocks = prices.agg(F.greatest(F.ceil(F.count_distinct("symbol") / BLOCK), F.lit(1)).alias("_blocks"))
    dealt = series.crossJoin(F.broadcast(blocks)).withColumn("block", F.pmod(F.xxhash64("symbol"), "_blocks"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return (dealt.select(F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"), "block", "symbol",
                         F.col("_s.span").alias("spans"), F.col("_s.r").alias("returns"))
            .groupBy("i", "j").applyInArrow(make_block_correlations(LEAST_MOVE),
                                            "symbol_a string, symbol_b string, spans long, correlation double"))
