"""Reports built on other jobs, against plain Python versions of the same rules on
the stored tables (including the table set with NULLs and repeated keys)."""

from __future__ import annotations

import collections
import math
import os

import pytest

from pricebars.operators import requests as rq
from pricebars.plans import activity, bars
from pricebars.sources.tables import read_table

from test_activity_cases import replay, requests

SETS = ["sf0.001", "odd"]


def plain_decisions(spark, root):
    """request_id -> (client, ts, admitted) by a sequential replay."""
    r = rq.with_client(rq.unique_requests(read_table(spark, root, "api_requests")))
    rows = r.selectExpr("request_id", "client", "ts", "unix_micros(ts) AS ts_us", "path").collect()
    counted = [(x.request_id, x.client, x.ts_us) for x in rows if x.path != "/health"]
    decided = replay(counted, rq.LIMIT)
    return {x.request_id: (x.client, x.ts, decided.get(x.request_id, True)) for x in rows}


@pytest.mark.parametrize("name", SETS)
def test_client_rejection_summary(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    expected = collections.defaultdict(lambda: [0, 0, 0, None, None])
    for client, ts, ok in plain_decisions(spark, root).values():
        e = expected[client]
        e[0] += 1
        e[1 if ok else 2] += 1
        e[3] = ts if e[3] is None else min(e[3], ts)
        e[4] = ts if e[4] is None else max(e[4], ts)
    got = {r.client: [r.requests, r.admitted, r.rejected, r.first_ts, r.last_ts]
           for r in activity.client_rejection_summary(spark, root).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("name", SETS)
def test_symbol_demand_daily(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    decisions = plain_decisions(spark, root)
    classified = rq.classify_requests(read_table(spark, root, "api_requests")).collect()
    counts, clients = collections.Counter(), collections.defaultdict(set)
    for c in classified:
        client, ts, ok = decisions[c.request_id]
        if c.route in rq.SYMBOL_ROUTES and c.valid and ok:
            key = (ts.date(), c.symbol)
            counts[key] += 1
            clients[key].add(client)
    got = {(r.day, r.symbol): (r.requests, r.clients) for r in activity.symbol_demand_daily(spark, root).collect()}
    assert got == {k: (n, len(clients[k])) for k, n in counts.items()}


def half_away(x: float, places: int) -> float:
    scaled = x * 10 ** places
    t = math.trunc(scaled)
    if abs(scaled - t) >= 0.5:
        t += 1 if scaled > 0 else -1
    return t / 10 ** places


@pytest.mark.parametrize("name", SETS)
def test_ema_continue_from_stored(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    closes = collections.defaultdict(list)
    for r in read_table(spark, root, "raw_prices").select("symbol", "date", "close").collect():
        closes[(r.symbol, r.date)].append(r.close)
    series = collections.defaultdict(list)
    for (sym, d), vals in closes.items():
        known = [v for v in vals if v is not None]
        series[sym].append((d, sum(known) / len(known) if known else None))
    stored = read_table(spark, root, "technical_indicators").collect()
    expected = {}
    for sym, rows in series.items():
        rows.sort()
        cols, starts = {}, []
        for n in (12, 26):
            cands = [(s.date, s.calculated_at is not None, s.calculated_at, s[f"ema_{n}"]) for s in stored
                     if s.symbol == sym and s[f"ema_{n}"] is not None]
            seed = max(cands, key=lambda c: (c[0], c[1], c[2] or 0, c[3])) if cands else None
            a, e, broken, out = 2 / (n + 1), (seed[3] if seed else None), False, []
            for d, c in rows:
                if seed is not None and d <= seed[0]:
                    out.append(None)
                    continue
                broken = broken or c is None
                if broken:
                    out.append(None)
                    continue
                e = c if e is None else half_away(a * c + (1 - a) * e, 6)
                out.append(e)
            cols[n] = out
            starts.append(seed[0] if seed else None)
        first = min((s for s in starts if s is not None), default=None)
        for i, (d, _) in enumerate(rows):
            if first is None or d > first:
                expected[(sym, d)] = (cols[12][i], cols[26][i])
    got = {(r.symbol, r.date): (r.ema_12, r.ema_26) for r in bars.ema_continue_from_stored(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("name", SETS)
def test_traffic_per_minute(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    expected = collections.Counter()
    for client, ts, _ in plain_decisions(spark, root).values():
        expected[(client, ts.replace(second=0, microsecond=0))] += 1
    got = {(r.client, r.window_start): r.requests for r in activity.traffic_per_minute(spark, root).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quota_pressure_daily(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    rejected = collections.defaultdict(list)
    for client, ts, ok in plain_decisions(spark, root).values():
        if not ok:
            rejected[(client, ts.date())].append(ts)
    expected = {k: (len(v), len({t.replace(second=0, microsecond=0) for t in v}), min(v), max(v))
                for k, v in rejected.items()}
    got = {(r.client, r.day): (r.rejected, r.minutes_limited, r.first_rejected, r.last_rejected)
           for r in activity.quota_pressure_daily(spark, root).collect()}
    assert got == expected


def test_quota_pressure_on_made_up_burst(spark):
    # Made-up burst: 300 requests in 30 seconds from one client, then 10 more a
    # minute later; 60 are rejected within one minute and nothing after.
    times = [i * 0.1 for i in range(300)] + [90 + i for i in range(10)]
    df = requests(spark, times)
    (row,) = rq.quota_pressure_daily(df).collect()
    assert (row.client, row.rejected, row.minutes_limited) == ("1.2.3.4", 60, 1)
