"""Watchlist fold and rate-limit replay, against hand-worked cases and a plain
Python replay of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

from pricebars.operators import requests as rq
from pricebars.operators import watchlist as wl
from pricebars.schemas import API_REQUESTS, WATCHLIST_CHANGES
from pricebars.sources.tables import read_table

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def changes(spark, items, uid="u1"):
    rows = [(uid, action, sym, seq, T0) for seq, (action, sym) in enumerate(items)]
    return spark.createDataFrame(rows, WATCHLIST_CHANGES)


def test_watchlist_order_of_addition(spark):
    log = changes(spark, [("add", "a"), ("add", "B"), ("add", "A"), ("remove", "a"), ("add", " a ")])
    got = [(r.position, r.symbol) for r in wl.watchlist_state(log).orderBy("position").collect()]
    assert got == [(1, "B"), (2, "A")]


def test_watchlist_ignores_blanks_and_unknown_actions(spark):
    log = changes(spark, [("add", "  "), ("add", ""), ("rename", "X"), ("remove", "Y"), ("add", "ｃｓｇ")])
    got = [(r.position, r.symbol) for r in wl.watchlist_state(log).collect()]
    assert got == [(1, "ＣＳＧ")]


def fold(items):
    out = []
    for action, sym in items:
        s = sym.strip().upper()
        if not s:
            continue
        if action == "add" and s not in out:
            out.append(s)
        elif action == "remove" and s in out:
            out.remove(s)
    return out


def test_watchlist_matches_sequential_fold(spark):
    rng = random.Random(7)
    syms = ["a", "A", "b", " c", "D", "e "]
    logs = {f"u{i}": [(rng.choice(["add", "add", "remove"]), rng.choice(syms)) for _ in range(30)]
            for i in range(6)}
    df = None
    for uid, items in logs.items():
        part = changes(spark, items, uid)
        df = part if df is None else df.unionByName(part)
    got = collections.defaultdict(list)
    for r in wl.watchlist_state(df).orderBy("uid", "position").collect():
        got[r.uid].append(r.symbol)
    assert dict(got) == {u: fold(items) for u, items in logs.items() if fold(items)}


def requests(spark, times, client="1.2.3.4", path="/api/prices/AAA", method="GET", uid=None):
    rows = [(i, T0 + dt.timedelta(seconds=t), method, path, None, client, None, uid, None)
            for i, t in enumerate(times)]
    return spark.createDataFrame(rows, API_REQUESTS)


def test_quota_boundary(spark):
    got = rq.admit_requests(requests(spark, [0, 1, 2, 60, 60.5]), limit=2)
    assert [r.admitted for r in got.orderBy("request_id").collect()] == [True, True, False, False, True]


def test_health_is_exempt(spark):
    got = rq.admit_requests(requests(spark, [0, 0, 0], path="/health"), limit=1)
    assert [r.admitted for r in got.collect()] == [True, True, True]


def test_client_of_forwarded_chain(spark):
    rows = [(1, T0, "GET", "/x", None, " 10.0.0.1 ,172.16.0.1", "lb", None, None),
            (2, T0, "GET", "/x", None, "", "10.0.0.2", None, None),
            (3, T0, "GET", "/x", None, None, None, None, None)]
    got = {r.request_id: r.client for r in rq.admit_requests(spark.createDataFrame(rows, API_REQUESTS)).collect()}
    assert got == {1: "10.0.0.1", 2: "10.0.0.2", 3: "unknown"}


def replay(rows, limit, window_us=60_000_000):
    by = collections.defaultdict(list)
    for rid, client, ts in rows:
        by[client].append((ts, rid))
    out = {}
    for client, items in by.items():
        kept = []
        for ts, rid in sorted(items):
            ok = sum(1 for a in kept if a >= ts - window_us) < limit
            if ok:
                kept.append(ts)
            out[rid] = ok
    return out


def test_quota_matches_plain_replay_across_chunks(spark):
    # Bursts that straddle the time chunks used to find sessions.
    rng = random.Random(3)
    times = sorted(rng.uniform(0, 3000) for _ in range(1500)) + [599.9 + i * 0.01 for i in range(40)]
    df = requests(spark, times)
    got = {r.request_id: r.admitted for r in rq.admit_requests(df, limit=5).collect()}
    us = [int(round(t * 1e6)) for t in times]
    assert got == replay([(i, "c", u) for i, u in enumerate(us)], 5)


def test_quota_on_stored_log(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "api_requests")
    got = {r.request_id: r.admitted for r in rq.admit_requests(log).collect()}
    rows = [(r.request_id, r.client, r.ts_us) for r in
            rq.with_client(rq.unique_requests(log)).where("path <> '/health'")
            .selectExpr("request_id", "client", "unix_micros(ts) AS ts_us").collect()]
    expected = replay(rows, rq.LIMIT)
    assert {k: v for k, v in got.items() if k in expected} == expected


def test_watchlist_write_quota(spark):
    df = requests(spark, [i * 0.1 for i in range(25)], method="POST", path="/api/watchlist", uid="u")
    got = [r.admitted for r in rq.admit_watchlist_writes(df).orderBy("request_id").collect()]
    assert got == [True] * 20 + [False] * 5
    anon = requests(spark, [0, 1], method="POST", path="/api/watchlist", uid=None)
    assert rq.admit_watchlist_writes(anon).count() == 0


def test_classify_routes(spark):
    rows = [(1, T0, "GET", "/api/prices/aapl", "days=30", None, "h", None, None),
            (2, T0, "GET", "/api/indicators/msft/latest", None, None, "h", None, None),
            (3, T0, "GET", "/api/prices/aapl", "days=abc", None, "h", None, None),
            (4, T0, "GET", "/api/indicators/aapl", "days=1826", None, "h", None, None),
            (5, T0, "OPTIONS", "/api/prices/aapl", None, None, "h", None, None),
            (6, T0, "DELETE", "/api/watchlist/tsla", None, None, "h", "u", None),
            (7, T0, "GET", "/api/prices/", None, None, "h", None, None)]
    got = {r.request_id: (r.route, r.symbol, r.days, r.valid)
           for r in rq.classify_requests(spark.createDataFrame(rows, API_REQUESTS)).collect()}
    assert got == {1: ("prices", "AAPL", 30, True), 2: ("latest", "MSFT", None, True),
                   3: ("prices", "AAPL", None, False), 4: ("indicators", "AAPL", 1826, False),
                   5: ("other", None, None, True), 6: ("watchlist_remove", "TSLA", None, True),
                   7: ("other", None, None, True)}


def replay_both(rows, limit, write_limit, window_us=60_000_000):
    """Plain replay of both quotas: rows are (request_id, client, ts_us, is_write)."""
    by = collections.defaultdict(list)
    for rid, client, ts, w in rows:
        by[client].append((ts, rid, w))
    out = {}
    for items in by.values():
        kept, writes = [], []
        for ts, rid, w in sorted(items):
            ok = sum(1 for a in kept if a >= ts - window_us) < limit
            wok = None
            if ok:
                kept.append(ts)
                if w:
                    wok = sum(1 for a in writes if a >= ts - window_us) < write_limit
                    if wok:
                        writes.append(ts)
            out[rid] = (ok, wok)
    return out


def decide(spark, rows, limit, write_limit=None):
    df = (spark.createDataFrame(rows, "request_id bigint, client string, ts_us bigint, is_write boolean")
          .withColumn("counted", rq.F.lit(True)))
    out = rq.replay_quota(df, limit, 60, write_limit)
    if write_limit is None:
        return {r.request_id: r.admitted for r in out.collect()}
    return {r.request_id: (r.admitted, r.write_admitted) for r in out.collect()}


def test_long_overload(spark):
    # Made-up traffic: one client far over the limit for ten minutes with no
    # pause, a second client with short bursts.
    rng = random.Random(7)
    rows, rid = [], 0
    for client, n, span in (("hot", 1500, 600), ("calm", 200, 600)):
        for t in sorted(rng.uniform(0, span) for _ in range(n)):
            rows.append((rid, client, int(t * 1e6), rng.random() < 0.3))
            rid += 1
    expected = replay_both(rows, 7, 2)
    assert decide(spark, rows, 7, 2) == expected
    plain = {k: v[0] for k, v in replay_both(rows, 7, 10 ** 9).items()}
    assert decide(spark, [r[:3] + (False,) for r in rows], 7) == plain


def test_overload_around_a_lull(spark):
    # Made-up traffic: overload, then a lull in which the quota state forgets the
    # past, then overload again.
    rng = random.Random(11)
    times = ([rng.uniform(0, 300) for _ in range(600)] + [rng.uniform(300, 600) for _ in range(20)]
             + [rng.uniform(600, 900) for _ in range(600)])
    rows = [(i, "c", int(t * 1e6)) for i, t in enumerate(sorted(times))]
    plain = replay(rows, 10)
    assert decide(spark, [r + (False,) for r in rows], 10) == plain


def test_both_quotas_on_stored_log(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.01"), "api_requests")
    r = (rq.with_client(rq.unique_requests(log)).where("path <> '/health'")
         .select("request_id", "client", rq.F.unix_micros("ts").alias("ts_us"),
                 (rq.is_write() & rq.F.col("uid").isNotNull()).alias("is_write")))
    rows = [tuple(x) for x in r.collect()]
    expected = replay_both(rows, 3, 1)
    assert decide(spark, rows, 3, 1) == expected


def test_day_of_constant_overload(spark):
    # Made-up traffic: a client that never pauses, on slot borders and between them.
    rng = random.Random(5)
    rows = [(i, "c", t, False) for i, t in enumerate(sorted(rng.randrange(0, 86_400, 2) * 1_000_000 for _ in range(30_000)))]
    assert decide(spark, rows, 4) == replay_recent(rows, 4)


def replay_recent(rows, limit, window_us=60_000_000):
    """Plain replay of one client that forgets times outside the window."""
    kept, out = collections.deque(), {}
    for rid, _, ts, _ in sorted(rows, key=lambda r: (r[2], r[0])):
        while kept and kept[0] < ts - window_us:
            kept.popleft()
        out[rid] = len(kept) < limit
        if out[rid]:
            kept.append(ts)
    return out
