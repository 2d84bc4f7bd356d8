"""Small hand-worked series for the indicator rules, including the ones that
differ from textbook definitions (no warm-up, unrounded seed, flat RSI of 100)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricebars.operators import indicators as ind
from pricebars.operators.scans import ema_series
from pricebars.schemas import RAW_PRICES

DAY0 = dt.date(2024, 1, 1)


def bars(spark, closes, symbol="AAA", start=DAY0):
    rows = [(symbol, "stock", start + dt.timedelta(days=i), c, c, c, c, 100.0, None)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, RAW_PRICES)


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_six_bar_case(spark):
    prices = bars(spark, [10.0, 11.0, 10.5, 12.0, 12.0, 9.0])
    out = ind.compute_indicators(prices, dt.datetime(2026, 1, 1))
    rows = out.orderBy("date").collect()
    assert [r.sma_20 for r in rows] == [10.0, 10.5, 10.5, 10.875, 11.1, 10.75]
    assert all(r.sma_20 == r.sma_50 == r.sma_200 for r in rows)
    assert [r.ema_12 for r in rows] == [10.0, 10.153846, 10.2071, 10.482931, 10.716326, 10.452276]
    assert [r.ema_26 for r in rows] == [10.0, 10.074074, 10.105624, 10.245948, 10.375878, 10.273961]
    assert [r.rsi_14 for r in rows] == [None, 100.0, 66.67, 83.33, 83.33, 41.67]
    assert [r.macd for r in rows] == [0.0, 0.0798, 0.1015, 0.237, 0.3404, 0.1783]
    assert [r.macd_signal for r in rows] == [0.0, 0.016, 0.0331, 0.0738, 0.1272, 0.1374]
    assert [r.macd_histogram for r in rows] == [0.0, 0.0638, 0.0684, 0.1631, 0.2133, 0.0409]
    assert [r.bb_upper for r in rows] == [10.0, 11.5, 11.3165, 12.354, 12.7, 12.8909]
    assert [r.bb_lower for r in rows] == [10.0, 9.5, 9.6835, 9.396, 9.5, 8.6091]
    # The histogram comes from 6-place values, not from the rounded columns.
    assert round(rows[3].macd - rows[3].macd_signal, 4) == 0.1632


def test_flat_series_rsi_is_100(spark):
    out = ind.compute_indicators(bars(spark, [5.0, 5.0, 5.0]), dt.datetime(2026, 1, 1))
    assert by_date(out, "rsi_14") == [None, 100.0, 100.0]
    assert by_date(out, "bb_upper") == [5.0, 5.0, 5.0]
    assert by_date(out, "bb_lower") == [5.0, 5.0, 5.0]


def test_falling_series_rsi_is_0(spark):
    assert by_date(ind.rsi(bars(spark, [5.0, 4.0, 3.0])), "rsi_14") == [None, 0.0, 0.0]


def test_null_close(spark):
    out = ind.compute_indicators(bars(spark, [10.0, None, 12.0]), dt.datetime(2026, 1, 1))
    assert by_date(out, "sma_20") == [10.0, 10.0, 11.0]
    assert by_date(out, "ema_12") == [10.0, None, None]
    assert by_date(out, "macd") == [0.0, None, None]
    assert by_date(out, "rsi_14") == [None, None, 100.0]
    assert by_date(out, "bb_upper")[1] is None


def test_repeated_key_is_averaged(spark):
    rows = [("AAA", "stock", DAY0, 10.0, 10.0, 10.0, 10.0, 1.0, None),
            ("AAA", "stock", DAY0, 12.0, 12.0, 12.0, 12.0, 1.0, None)]
    prices = spark.createDataFrame(rows, RAW_PRICES)
    assert [r.close for r in ind.daily_close(prices).collect()] == [11.0]


def test_trend_labels(spark):
    up = bars(spark, [float(i) for i in range(1, 60)], symbol="UP")
    down = bars(spark, [float(i) for i in range(60, 1, -1)], symbol="DN")
    short = bars(spark, [1.0, 2.0, 3.0], symbol="SH")
    got = {r.symbol: r.trend_signal for r in ind.latest_trend(up.unionByName(down).unionByName(short)).collect()}
    assert got == {"UP": "bullish", "DN": "bearish", "SH": "neutral"}


def test_sma_uses_exact_mean(spark):
    # 1.00005 is 1.0000499999... as a double; the exact mean of the stored
    # decimals is a tie and rounds away from zero.
    closes = [1.0001, 1.0]
    assert by_date(ind.sma(bars(spark, closes), (20,)), "sma_20") == [1.0001, 1.0001]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=0.01, max_value=1000, allow_nan=False).map(lambda x: round(x, 6)),
                min_size=2, max_size=40))
def test_properties(spark, closes):
    out = ind.compute_indicators(bars(spark, closes), dt.datetime(2026, 1, 1)).collect()
    for r in out:
        assert r.rsi_14 is None or 0.0 <= r.rsi_14 <= 100.0
        assert r.bb_lower <= r.bb_upper
    expected = ema_series(closes, 2.0 / 13)
    assert [r.ema_12 for r in sorted(out, key=lambda r: r.date)] == pytest.approx(expected, abs=0)


def test_appending_bars_keeps_earlier_values(spark):
    closes = [10.0, 11.0, 10.5, 12.0, 12.0, 9.0, 9.5, 10.25]
    short = ind.compute_indicators(bars(spark, closes[:5]), dt.datetime(2026, 1, 1)).orderBy("date").collect()
    long = ind.compute_indicators(bars(spark, closes), dt.datetime(2026, 1, 1)).orderBy("date").collect()
    assert [tuple(r) for r in short] == [tuple(r) for r in long[:5]]


def test_result_ignores_partitioning(spark):
    closes = [float(10 + (i * 7) % 5) for i in range(80)]
    prices = bars(spark, closes).unionByName(bars(spark, closes[::-1], symbol="BBB"))
    a = sorted(tuple(r) for r in ind.compute_indicators(prices, dt.datetime(2026, 1, 1)).collect())
    b = sorted(tuple(r) for r in ind.compute_indicators(prices.repartition(7), dt.datetime(2026, 1, 1)).collect())
    assert a == b
