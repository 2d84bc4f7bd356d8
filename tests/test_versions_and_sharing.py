"""Versions of bars, shared request logs, suggestions and plans to mend damage, over rows that the
tests make up."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import random
import statistics
from collections import Counter

import pytest

from pricebars.operators import indicators as ind
from pricebars.operators import ingest as ing
from pricebars.operators import reads as rd
from pricebars.operators import requests as rq
from pricebars.operators import suggestions
from pricebars.operators import watchlist as wl
from pricebars.plans import activity
from pricebars.schemas import API_REQUESTS, RAW_PRICES, SYMBOL_SETTINGS
from pricebars.sources import tables

T0 = dt.datetime(2026, 12, 1)
DAY = dt.date(2026, 1, 5)  # a Monday


def bar(symbol, day, close, loaded=None, volume=1.0):
    return symbol, "stock", DAY + dt.timedelta(days=day), close, close, close, close, volume, loaded


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_PRICES)


def closes(versions):
    return sorted((r.symbol, r.date, r.version, r.close, r.current) for r in versions.collect())


def hour(n):
    return T0 + dt.timedelta(hours=n)


def requests_of(spark, rows):
    """Made-up requests (id, path, client, uid)."""
    return spark.createDataFrame([(i, T0, "GET", path, None, client, None, uid, None) for i, path, client, uid in rows], API_REQUESTS)


def test_shared_log_hides_who_asked(spark):
    rows = [(1, "/api/prices/ABC", "203.0.113.9", None), (1, "/api/prices/ABC", "203.0.113.9", None),
            (2, "/api/prices/my-secret", "203.0.113.9, 10.0.0.1", "u1"), (3, "/health", "203.0.113.8", "u1"), (4, "/", None, "203.0.113.9")]
    log, prices = requests_of(spark, rows), frame(spark, [bar("ABC", 0, 1.0), bar("ABC", 1, 1.0)])

    def codes(key):
        return {r.request_id: r for r in rq.shareable_requests(log, prices, key).collect()}

    once, again, other = codes(b"one"), codes(b"one"), codes(b"two")
    assert once == again and sorted(once) == [1, 2, 3, 4]
    assert once[1].client_code == once[2].client_code != once[3].client_code
    assert once[2].user_code == once[3].user_code and once[1].user_code is None
    assert once[4].user_code != once[1].client_code  # equal text in two columns can't be linked
    assert once[1].client_code != other[1].client_code != hashlib.sha256(b"203.0.113.9").hexdigest()
    assert not any(text in repr(once) for text in ("203.0.113", "u1", "secret", "SECRET"))


def test_shared_log_keeps_the_key_out(spark, data_dir, work_dir):
    root, key = os.path.join(data_dir, "odd"), b"made-up key for this test"
    copy = activity.share_request_log(spark, root, key, f"{work_dir}/copy")
    log = rq.with_client(rq.unique_requests(tables.read_table(spark, root, "api_requests")))
    for code, original in (("client_code", "client"), ("user_code", "uid")):
        assert Counter(r["count"] for r in copy.groupBy(code).count().collect()) == \
            Counter(r["count"] for r in log.groupBy(original).count().collect())
    plan = rq.shareable_requests(log, tables.read_table(spark, root, "raw_prices"), key)._jdf.queryExecution().toString()
    stored = b"".join(open(f"{work_dir}/copy/{f}", "rb").read() for f in os.listdir(f"{work_dir}/copy"))
    assert key not in stored and key.decode() not in plan and key.hex() not in plan.lower()


def test_suggestions_equal_a_plain_computation(spark):
    rng = random.Random(8)
    lists = {f"u{i}": rng.sample("abcdefghij", rng.randint(1, 6)) for i in range(40)} | {"all": list("abcdefghij"), "none": ["?"]}
    state = spark.createDataFrame([(u, i, s) for u, own in lists.items() for i, s in enumerate(own, 1)], "uid string, position int, symbol string")
    got = {}
    for r in wl.recommend_symbols(state, frame(spark, [bar(s, 0, 1.0) for s in "abcdefghijk"])).orderBy("uid", "rank").collect():
        got.setdefault(r.uid, []).append((r.symbol, r.score))
    held = {s: {u for u, own in lists.items() if s in own} for s in "abcdefghij"}
    for u, own in lists.items():
        score = {t: sum(len(held[s] & held[t]) / math.sqrt(len(held[s]) * len(held[t])) for s in own if s in held) for t in held if t not in own}
        best = sorted(((t, round(x, 6)) for t, x in score.items() if x > 0), key=lambda p: (-p[1], p[0]))[:5]
        assert [s for s, _ in got.get(u, [])] == [s for s, _ in best]
        assert [x for _, x in got.get(u, [])] == pytest.approx([x for _, x in best], abs=1e-6)


def test_suggestions_over_several_blocks_of_symbols(spark, monkeypatch):
    """Lists of very different length, whose best symbols lie in several blocks."""
    for name, most in (("PAIRS", 50), ("LISTS", 7)):
        monkeypatch.setattr(suggestions, name, most)
    monkeypatch.setattr(wl, "BLOCK", 7)
    rng, symbols = random.Random(9), [f"S{k}" for k in range(30)]
    lists = {f"u{i}": rng.sample(symbols, rng.choice([1, 2, 3, 25])) for i in range(60)} | {"same": ["S1"], "too": ["S1"], "every": symbols}
    state = spark.createDataFrame([(u, i, s) for u, own in lists.items() for i, s in enumerate(own, 1)], "uid string, position int, symbol string")
    rows = wl.recommend_symbols(state, frame(spark, [bar(s, 0, 1.0) for s in symbols]), 3)
    got = {(r.uid, r.rank): (r.symbol, r.score) for r in rows.collect()}
    held = {s: {u for u, own in lists.items() if s in own} for s in symbols}
    want = {}
    for u, own in lists.items():
        score = {t: round(sum(len(held[s] & held[t]) / math.sqrt(len(held[s]) * len(held[t])) for s in own), 6) for t in symbols if t not in own}
        best = sorted((-x, t) for t, x in score.items() if x > 0)[:3]
        want |= {(u, k): (t, -x) for k, (x, t) in enumerate(best, 1)}
    assert got == want


def test_growth_needs_prices_on_both_sides(spark):
    end = DAY + dt.timedelta(days=400)
    prices = frame(spark, [bar("OLD", 0, 2.0), bar("OLD", 100, 4.0), bar("OLD", 390, 8.0), bar("YOUNG", 395, 1.0), bar("YOUNG", 399, 3.0),
                           bar("GONE", 10, 5.0), bar("OLD", 401, 99.0), bar("OLD", 399, -1.0)])
    state = spark.createDataFrame([("u", 1, "OLD"), ("u", 2, "YOUNG"), ("u", 3, "GONE"), ("u", 4, "?"), ("v", 1, "GONE")],
                                  "uid string, position int, symbol string")
    got = {tuple(r) for r in wl.watchlist_performance(state, ind.daily_close(prices), end).collect()}
    assert got == {("u", n, 4, 1, g, g, g) for n, g in ((30, 2.0), (90, 2.0), (180, 2.0), (365, 4.0))}


def test_correlations_compare_equal_spans_only(spark):
    rows = [bar("A", d, c) for d, c in enumerate([1.0, 2.0, 3.0, 3.0])] + [bar("B", d, c * 7) for d, c in enumerate([1.0, 2.0, 3.0, 3.0])]
    rows += [bar("FLAT", d, 5.0) for d in range(4)] + [bar("GAP", d, c) for d, c in ((0, 1.0), (2, 5.0), (3, 2.0))]
    got = {(r.symbol_a, r.symbol_b): (r.spans, r.correlation) for r in ind.symbol_correlations(frame(spark, rows)).collect()}
    assert got == {("A", "B"): (3, pytest.approx(1.0)), ("A", "FLAT"): (3, None), ("B", "FLAT"): (3, None)}


def test_correlations_of_many_symbols(spark, monkeypatch):
    """Series with holes, a steady growth, a missing number and hardly any move, over several blocks;
    no join makes a row for each two returns."""
    monkeypatch.setattr(ind, "BLOCK", 7)
    rng, close = random.Random(5), {}
    for k in range(30):
        price = 10.0
        for d in range(60):
            price *= {0: 1.01, 1: 1.01 + 1e-6 * (d % 3)}.get(k, rng.uniform(0.9, 1.12))
            if k < 2 or rng.random() < 0.9:
                close[f"S{k}", d] = math.nan if (k, d) == (2, 30) else price
    pairs = ind.symbol_correlations(frame(spark, [bar(s, d, c) for (s, d), c in close.items()]))
    got = {(r.symbol_a, r.symbol_b): (r.spans, r.correlation) for r in pairs.collect()}
    returns = {}
    for s in {s for s, _ in close}:
        days = sorted(d for t, d in close if t == s)
        returns[s] = {(a, b): close[s, b] / close[s, a] - 1 for a, b in zip(days, days[1:])}
    assert len(got) == 30 * 29 // 2
    for (a, b), (spans, correlation) in got.items():
        shared = returns[a].keys() & returns[b].keys()
        assert a < b and spans == len(shared)
        if "S0" in (a, b):
            assert correlation is None
        else:
            x, y = ([returns[s][k] for k in shared] for s in (a, b))
            expected = math.nan if any(map(math.isnan, x + y)) else statistics.correlation(x, y)
            assert correlation == pytest.approx(expected, abs=1e-7, nan_ok=True)
    joins = [line for line in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 1 and "Join Cross" in joins[0]


def test_damage_of_configured_symbols(spark):
    rows = [bar("A", 0, 1.0), bar("A", 1, None), bar("A", 1, None), bar("A", 3, -1.0), bar("A", 4, 1.0), bar("FINE", 0, 1.0), bar("OTHER", 0, None)]
    settings = spark.createDataFrame([(" A", "stock", 1), ("A ", "stock", 2), ("a", "crypto", 1), ("FINE", "stock", 3), ("NEW", "stock", 4)],
                                     SYMBOL_SETTINGS)
    got = {tuple(r) for r in ing.repair_fetch_plan(settings, frame(spark, rows), DAY + dt.timedelta(days=10)).collect()}
    assert got == {(kind, entry, "A", 1, 2, DAY + dt.timedelta(days=1), 9) for kind, entry in (("stock", "A"), ("crypto", "a"))}


def test_periods_add_up(spark):
    rows = [bar("A", d, None if d in (0, 6) else float(d), volume=2.0) for d in range(40)]
    got = {(r.period, r.start): r for r in rd.period_bars(frame(spark, rows)).collect()}
    week = got["week", DAY]
    assert (week.open, week.close, week.high, week.low, week.volume, week.days) == (1.0, 5.0, 5.0, 1.0, 14.0, 7)
    assert {p: sum(r.days for k, r in got.items() if k[0] == p) for p in ("week", "month")} == {"week": 40, "month": 40}
    assert got["month", dt.date(2026, 2, 1)].days == 13
