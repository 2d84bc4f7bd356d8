"""Stops in the middle of a table replacement, and inputs beyond the usual limits."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pricebars.operators import indicators, ingest, learning, quality, reads, requests, watchlist
from pricebars.schemas import API_REQUESTS, CRYPTO_PAYLOADS, RAW_PRICES
from pricebars.sources import tables

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def bars(spark, closes, volumes=None):
    return spark.createDataFrame([("AAA", "stock", dt.date(2026, 1, 1) + dt.timedelta(days=i), c, c, c, c, v, None)
                                  for i, (c, v) in enumerate(zip(closes, volumes or [1.0] * len(closes)))], RAW_PRICES)


@pytest.mark.parametrize("steps", range(4))
def test_replacement_survives_a_stop(spark, work_dir, monkeypatch, steps):
    tables.write_table(bars(spark, [1.0, 2.0]), work_dir, "raw_prices")
    fs_of, left = tables._fs, [steps]

    class Stopping:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            if name in ("create", "rename", "mkdirs"):
                if not left[0]:
                    raise KeyboardInterrupt
                left[0] -= 1
            return getattr(self.fs, name)

    monkeypatch.setattr(tables, "_fs", lambda s, p: (Stopping(fs_of(s, p)[0]), fs_of(s, p)[1]))
    try:
        tables.replace_table(bars(spark, [1.0, 2.0, 3.0]), work_dir, "raw_prices")
        stopped = False
    except KeyboardInterrupt:
        stopped = True
    monkeypatch.setattr(tables, "_fs", fs_of)
    tables.create_tables(spark, work_dir)
    assert stopped == (steps < 2)
    assert tables.read_table(spark, work_dir, "raw_prices").count() == (2 if stopped else 3)
    tables.replace_table(bars(spark, [1.0] * 4), work_dir, "raw_prices")
    assert tables.read_table(spark, work_dir, "raw_prices").count() == 4


def test_every_copy_of_a_spike_is_reported(spark):
    row = bars(spark, [1.0], [5.0])
    copies = row.crossJoin(spark.range(50)).drop("id")
    found = quality.volume_spikes(copies, factor=0)
    assert found.count() == 31  # all copies with a full frame of 20


def test_json_validity(spark):
    # Made-up payloads, some of them broken on purpose.
    good = '{"prices":[[1764547200000,2.5]]}'
    texts = [good, good + " garbage", "[]", '"too many requests"', ' { "prices" : [ [ 1764547200000 , 2.5 ] ] } ', good[:-3], "", "1, 2",
             '{"error":{"code":429}}', f"[{good}]", good.replace('"', "'"), good.replace("2.5", "NaN"), good + ",0] x", "null", "7"]
    df = spark.createDataFrame([("coin", t, i, T0) for i, t in enumerate(texts)], "coin_id string, payload string, seq bigint, fetched_at timestamp")
    assert df.columns == [f.name for f in CRYPTO_PAYLOADS.fields]
    rejected = {r.seq: r.reason for r in ingest.rejected_crypto_coins(df).collect()}
    assert rejected == dict.fromkeys([i for i, t in enumerate(texts) if not _valid(t)], "invalid_json")
    assert {r.seq for r in ingest.parse_crypto_charts(df, T0).collect()} == {0, 4}


def test_charts_are_parsed_once(spark):
    df = spark.createDataFrame([], CRYPTO_PAYLOADS)
    for job in (ingest.rejected_crypto_coins(df), ingest.parse_crypto_charts(df, T0)):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson(") == 1 and "Join" not in plan


def _valid(text):
    def refuse(name):
        raise ValueError(name)
    try:
        json.loads(text, parse_constant=refuse)
    except ValueError:
        return False
    return True


def _request(i, query, path="/api/prices/AAA", client="10.0.0.1", at=0.0):
    return i, T0 + dt.timedelta(seconds=at), "GET", path, query, client, None, None, "agent"


def test_huge_day_count_is_an_integer_out_of_range(spark):
    df = spark.createDataFrame([_request(0, "days=99999999999"), _request(1, "days=x"), _request(2, "days=7")], API_REQUESTS)
    got = {r.request_id: (r.valid, r._days_not_int) for r in requests.classify_requests(df).collect()}
    assert got == {0: (False, False), 1: (False, True), 2: (True, False)}


def test_bots_of_different_strength(spark):
    rows = [_request(0, None, client=f"10.0.0.{c}", at=2000 * i + c) for c in range(60) for i in range(5)]
    for bot, n in enumerate((30, 35, 40, 400)):
        rows += [_request(0, None, client=f"192.0.2.{bot}", at=i * 0.1) for i in range(n)]
    df = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], API_REQUESTS)
    bots = {r.client for r in learning.cluster_clients_by_behaviour(df, k=3).collect() if r.behaviour == "bot-like"}
    assert bots == {f"192.0.2.{i}" for i in range(4)}


def test_averages_against_decimal_arithmetic(spark):
    closes = [round(20 + (i * 37 % 23) / 7, 6) for i in range(60)]
    got = indicators.compute_indicators(bars(spark, closes), T0).orderBy("date").collect()
    places = lambda x, n: x.quantize(Decimal(1).scaleb(-n), ROUND_HALF_UP)
    fast = slow = line_before = None
    for row, close in zip(got, map(lambda c: Decimal(str(c)), closes)):
        fast = close if fast is None else places((2 * close + 11 * fast) / 13, 6)
        slow = close if slow is None else places((2 * close + 25 * slow) / 27, 6)
        line = fast - slow
        line_before = line if line_before is None else places((line + 4 * line_before) / 5, 6)
        assert (row.ema_12, row.ema_26) == pytest.approx((float(fast), float(slow)), abs=2e-6)
        assert (row.macd, row.macd_signal) == pytest.approx((float(line), float(line_before)), abs=1.1e-4)


def test_served_symbols_and_user_lists(spark):
    settings = spark.createDataFrame([(" aa ", "stock", 0), (" ", "crypto", 1)], "symbol string, asset_type string, list_pos int")
    prices = bars(spark, [1.0])
    assert [r.symbol for r in reads.served_symbols(settings, prices).collect()] == ["AA"]
    assert [r.symbol for r in reads.served_symbols(settings.where("list_pos = 1"), prices).collect()] == ["AAA"]
    state = spark.createDataFrame([("u", 2, "B"), ("u", 1, "C"), ("v", 1, "D")], "uid string, position int, symbol string")
    users = spark.createDataFrame([("u",), ("u",), ("new",), (None,)], "uid string")
    assert {r.uid: r.symbols for r in watchlist.user_watchlists(state, users).collect()} == {"u": ["C", "B"], "new": []}
