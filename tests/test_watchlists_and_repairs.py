"""Watchlist histories and alerts, repairs, load previews, backtests and cache replays, each
against a plain version over rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from pricebars.operators import indicators as ind
from pricebars.operators import ingest as ing
from pricebars.operators import quality as q
from pricebars.operators import requests as rq
from pricebars.operators import watchlist as wl
from pricebars.plans import activity
from pricebars.schemas import API_REQUESTS, RAW_PRICES, WATCHLIST_CHANGES
from pricebars.sources import tables

T0 = dt.datetime(2026, 12, 1)
DAY = dt.date(2026, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def bar(symbol, day, close, volume=1.0, loaded=None, kind="stock"):
    return symbol, kind, DAY + dt.timedelta(days=day), close, close, close, close, volume, loaded


def test_lists_as_of_every_change(spark):
    rng = random.Random(5)
    changes = [(f"u{rng.randint(0, 2)}", rng.choice(["add", "add", "remove", "look"]), rng.choice(["a", " A", "b", "C", " "]), i,
                T0 + dt.timedelta(seconds=rng.randint(0, 99))) for i in range(150)]
    df = spark.createDataFrame(changes + changes[::7], WATCHLIST_CHANGES)
    history = wl.watchlist_history(df).cache()
    lists, now = {}, {}
    for uid, action, symbol, seq, _ in changes:
        symbol = symbol.strip().upper()
        own = now.setdefault(uid, [])
        if symbol and action == "add" and symbol not in own:
            own.append(symbol)
        if symbol and action == "remove" and symbol in own:
            own.remove(symbol)
        lists[seq] = sorted((u, i, s) for u, own in now.items() for i, s in enumerate(own, 1))
    stays = history.collect()
    for seq, want in lists.items():
        there = [s for s in stays if s.from_seq <= seq and (s.to_seq is None or s.to_seq > seq)]
        assert {(s.uid, s.symbol) for s in there} == {(u, s) for u, _, s in want}
    for seq in (3, 70, 149):
        assert rows_of(wl.lists_as_of(history, seq)) == sorted(lists[seq], key=repr)
    assert rows_of(wl.lists_as_of(history, 149)) == rows_of(wl.watchlist_state(df))


def test_alerts_are_stored_once(spark, data_dir, work_dir):
    root = os.path.join(data_dir, "sf0.001")
    activity.store_watchlist_alerts(spark, root, work_dir)
    once = rows_of(tables.read_table(spark, work_dir, "watchlist_alerts"))
    activity.store_watchlist_alerts(spark, root, work_dir)
    assert rows_of(tables.read_table(spark, work_dir, "watchlist_alerts")) == once == sorted(set(once), key=repr)


def test_alerts_equal_the_single_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    prices = tables.read_table(spark, root, "raw_prices")
    stale = {r.symbol for r in q.stale_symbols(prices, dt.date(2026, 12, 31)).collect()}
    last = {r.symbol: r.d for r in prices.groupBy("symbol").agg({"date": "max"}).toDF("symbol", "d").collect() if r.symbol not in stale}
    found = {(r.symbol, r.date, f"macd_{r.direction}") for r in ind.macd_crossovers(prices).collect()}
    found |= {(r.symbol, r.date, f"{r.side}_band") for r in ind.bollinger_breakouts(prices).collect()}
    for r in ind.compute_indicators(prices, T0).where("rsi_14 > 70 or rsi_14 < 30").collect():
        found.add((r.symbol, r.date, "overbought" if r.rsi_14 > 70 else "oversold"))
    want = {(uid, s, d, alert) for s, d, alert in found if last.get(s) == d
            for uid in [r.uid for r in wl.watchlist_state(tables.read_table(spark, root, "watchlist_changes"))
                        .where(f"symbol = '{s}'").collect()]}
    got = [tuple(r) for r in activity.watchlist_alerts(spark, root).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_backtest_equals_a_loop(spark):
    rng = random.Random(3)
    rows = []
    for symbol in ("UP", "ODD"):
        price = 20.0
        for day in range(160):
            price = round(price * rng.uniform(0.95, 1.06), 4)
            rows.append(bar(symbol, day, rng.choice([price] * 9 + [None, 0.0, -1.0]) if symbol == "ODD" else price))
    rows.append(bar("ONE", 1, 5.0))
    df = spark.createDataFrame(rows, RAW_PRICES)
    labels = {(r.symbol, r.date): r.trend_signal for r in ind.trend_by_key(df).collect()}
    want = {}
    for symbol in ("UP", "ODD"):
        series = [(r[2], r[6]) for r in rows if r[0] == symbol and r[6] and r[6] > 0]
        value = peak = low = 1.0
        held, entries, before = 0, 0, False
        for (d0, c0), (_, c1) in zip(series, series[1:]):
            now = labels[symbol, d0] == "bullish"
            entries += now and not before
            held, before = held + now, now
            value *= c1 / c0 if now else 1.0
            peak = max(peak, value)
            low = min(low, value / peak)
        want[symbol] = (len(series) - 1, held, entries, value, series[-1][1] / series[0][1], low)
    got = {r.symbol: tuple(r)[1:] for r in ind.backtest_trend_rule(df).collect()}
    assert got == want and want["UP"][1] > 5


def test_cache_replay_equals_a_loop(spark):
    rng, events, t = random.Random(9), [], 1_796_000_000.0
    for i in range(1500):
        t += rng.choice([0, 0.5, 4, 29.999999, 30, 31, 200, 900, 40_000]) if rng.random() < 0.3 else rng.random() * 3
        route = rng.choice(["symbols", "watchlist_get", "watchlist_get", "watchlist_add", "watchlist_remove", "prices"])
        events.append((i, route, dt.datetime.fromtimestamp(round(t, 6), dt.timezone.utc), rng.choice("uvw")))
    want, filled = {}, {}
    for _, route, ts, uid in events:
        if route in ("watchlist_add", "watchlist_remove"):
            filled.pop(uid, None)
        if route not in ("symbols", "watchlist_get"):
            continue
        cache, entry, lives = ("symbols", None, 300) if route == "symbols" else ("watchlist", uid, 30)
        counts = want.setdefault((ts.date(), cache), [0, 0, 0])
        hit = entry in filled and ts - filled[entry] < dt.timedelta(seconds=lives)
        counts[0] += 1
        counts[1 if hit else 2] += 1
        if not hit:
            filled[entry] = ts
    df = spark.createDataFrame(events, "request_id long, route string, ts timestamp, uid string").repartition(6)
    assert rows_of(rq.cache_replay_daily(df)) == sorted(((*k, *v) for k, v in want.items()), key=repr)


def test_years_to_repair(spark):
    rows = [bar("A", 1, 1.0), bar("A", 400, 1.0), bar("A", 400, 2.0), bar("b", 800, 1.0)]
    assert rows_of(ing.years_to_repair(spark.createDataFrame(rows, RAW_PRICES))) == [(2027,), (2028,)]


def test_other_routes_use_quota_without_being_returned(spark):
    """One client: 300 price requests in a minute leave no quota for its symbol list."""
    row = lambda i, second, path: (i, T0 + dt.timedelta(seconds=second), "GET", path, None, "c", None, None, "agent")
    log = spark.createDataFrame([row(i, i / 10, "/api/prices/A") for i in range(300)] + [row(300, 31, "/api/symbols"), row(301, 900, "/api/symbols"),
                                                                                         row(302, 901, "/api/prices/A")], API_REQUESTS)
    none = spark.createDataFrame([], "symbol string")
    got = rq.replay_response_status(log, none, routes=rq.CACHED_ROUTES)
    assert rows_of(got) == [(300, "symbols", 429), (301, "symbols", 200)]
