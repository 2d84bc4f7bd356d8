"""Hand-worked cases for the four quality rules."""

from __future__ import annotations

import datetime as dt

from pricebars.operators import quality as q
from pricebars.schemas import RAW_PRICES


def weekdays(start, end, skip=()):
    d, out = start, []
    while d <= end:
        if d.weekday() < 5 and d not in skip:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def frame(spark, dates, symbol="AAA", close=10.0, high=11.0, low=9.0, volume=100.0):
    rows = [(symbol, "stock", d, close, high, low, close, volume, None) for d in dates]
    return spark.createDataFrame(rows, RAW_PRICES)


def days(start, n):
    return {start + dt.timedelta(days=i) for i in range(n)}


def test_gap_of_four_weekdays(spark):
    # Monday 2024-01-08 to Thursday 2024-01-11 missing.
    dates = weekdays(dt.date(2024, 1, 1), dt.date(2024, 1, 31), skip=days(dt.date(2024, 1, 8), 4))
    got = q.gap_alerts(frame(spark, dates)).collect()
    assert [(r.affected_date, r.detail) for r in got] == [
        (dt.date(2024, 1, 8), "Missing trading dates from 2024-01-08 to 2024-01-11 (4 consecutive days)")]
    assert got[0].check_name == "missing_date_gap" and got[0].severity == "critical"


def test_weekend_splits_gap(spark):
    # Thursday 2024-01-11 to Tuesday 2024-01-16: two runs of 2, no finding.
    dates = weekdays(dt.date(2024, 1, 1), dt.date(2024, 1, 31), skip=days(dt.date(2024, 1, 11), 6))
    assert q.gap_alerts(frame(spark, dates)).count() == 0
    assert q.missing_trading_days(frame(spark, dates)).count() == 4


def test_two_week_outage_reported_twice(spark):
    dates = weekdays(dt.date(2024, 1, 1), dt.date(2024, 1, 31), skip=days(dt.date(2024, 1, 8), 12))
    got = sorted(r.detail for r in q.gap_alerts(frame(spark, dates)).collect())
    assert got == ["Missing trading dates from 2024-01-08 to 2024-01-12 (5 consecutive days)",
                   "Missing trading dates from 2024-01-15 to 2024-01-19 (5 consecutive days)"]


def test_price_anomaly_thresholds(spark):
    d = dt.date(2024, 1, 2)
    rows = [(f"S{i}", "stock", d, 10.0, 10.0, 9.0, c, 1.0, None) for i, c in enumerate([15.0, 15.01, 0.0, 8.0])]
    rows.append(("S4", "stock", d, 1.0, 9.0, 10.0, 9.5, 1.0, None))
    rows.append(("S5", "stock", d, 1.0, None, 10.0, -3.5, 1.0, None))
    got = {r.symbol: r.detail for r in q.price_anomalies(spark.createDataFrame(rows, RAW_PRICES)).collect()}
    assert got == {"S1": "close=15.01, high=10, low=9", "S2": "close=0, high=10, low=9",
                   "S4": "close=9.5, high=9, low=10", "S5": None}


def test_volume_spike_boundary(spark):
    dates = weekdays(dt.date(2024, 1, 1), dt.date(2024, 2, 29))[:21]

    def spikes(last):
        vols = [100.0] * 19 + [last] + [100.0]
        rows = [("AAA", "stock", d, 1.0, 1.0, 1.0, 1.0, v, None) for d, v in zip(dates, vols)]
        return q.volume_spikes(spark.createDataFrame(rows, RAW_PRICES)).collect()

    assert spikes(1900.0) == []
    got = spikes(1901.0)
    assert [(r.affected_date, r.detail) for r in got] == [(dates[19], "volume=1901, avg_20d=190.05")]


def test_volume_spike_needs_full_frame(spark):
    dates = weekdays(dt.date(2024, 1, 1), dt.date(2024, 2, 29))[:20]
    vols = [100.0] * 9 + [None] + [100.0] * 9 + [5000.0]
    rows = [("AAA", "stock", d, 1.0, 1.0, 1.0, 1.0, v, None) for d, v in zip(dates, vols)]
    assert q.volume_spikes(spark.createDataFrame(rows, RAW_PRICES)).count() == 0


def test_volume_spike_with_many_copies(spark):
    # A key stored 50 times exactly: copies are scanned at most 20 times, and the
    # row after them is judged against the same frame as without the cap.
    dates = weekdays(dt.date(2024, 1, 1), dt.date(2024, 2, 29))[:3]
    rows = [("AAA", "stock", dates[0], 1.0, 1.0, 1.0, 1.0, 10.0, None)] * 50
    rows += [("AAA", "stock", dates[1], 1.0, 1.0, 1.0, 1.0, 1000.0, None)]
    got = q.volume_spikes(spark.createDataFrame(rows, RAW_PRICES)).collect()
    assert [r.detail for r in got] == ["volume=1000, avg_20d=59.5"]


def test_staleness(spark):
    as_of = dt.date(2024, 1, 10)
    a = frame(spark, [dt.date(2024, 1, 8)], symbol="FRESH")
    b = frame(spark, [dt.date(2024, 1, 7)], symbol="STALE")
    got = q.stale_symbols(a.unionByName(b), as_of).collect()
    assert [(r.symbol, r.affected_date, r.detail) for r in got] == [
        ("STALE", dt.date(2024, 1, 7), "Latest row is 3 days behind current_date")]


def test_report_stamps_every_finding(spark):
    now = dt.datetime(2024, 1, 10, 18, 0, tzinfo=dt.timezone.utc)
    prices = frame(spark, [dt.date(2024, 1, 1)], close=-1.0)
    got = q.quality_report(prices, dt.date(2024, 1, 10), "run-x", now).collect()
    assert sorted(r.check_name for r in got) == ["price_anomaly", "stale_data"]
    assert {r.run_id for r in got} == {"run-x"}
