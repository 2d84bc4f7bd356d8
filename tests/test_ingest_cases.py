"""Landed data into bars: normalization, crypto documents, last arrival, upsert."""

from __future__ import annotations

import datetime as dt
import json

from pricebars.operators import ingest as ing
from pricebars.schemas import CRYPTO_PAYLOADS, RAW_PRICES, STOCK_HISTORY

NOW = dt.datetime(2026, 12, 31, 18, 0, tzinfo=dt.timezone.utc)
DAY_MS = 86_400_000


def payloads(spark, docs):
    rows = [(coin, text, seq, NOW) for seq, (coin, text) in enumerate(docs)]
    return spark.createDataFrame(rows, CRYPTO_PAYLOADS)


def test_stock_rows(spark):
    rows = [("abc", dt.datetime(2024, 1, 2, 5, 0), 1.0000005, 2.0, float("nan"), None, 12.5, 7, NOW)]
    out = ing.normalize_stock_bars(spark.createDataFrame(rows, STOCK_HISTORY), NOW).collect()[0]
    assert (out.symbol, out.date, out.open, out.high, out.low, out.close, out.volume, out.seq) == (
        "abc", dt.date(2024, 1, 2), 1.000001, 2.0, None, None, 12.5, 7)


def test_two_points_one_day_later_wins(spark):
    day = 19_700 * DAY_MS
    doc = json.dumps({"prices": [[day, 1.5], [day + 3_600_000, 1.75]], "total_volumes": [[day, 10.123]]})
    landed = payloads(spark, [("coin", doc)])
    points = ing.parse_crypto_charts(landed, NOW).orderBy("pos").collect()
    assert [(p.symbol, p.close, p.volume) for p in points] == [("COIN", 1.5, 10.12), ("COIN", 1.75, 0.0)]
    empty = spark.createDataFrame([], STOCK_HISTORY)
    bar = ing.dedupe_landed_bars(empty, landed, NOW).collect()
    assert [(b.close, b.volume) for b in bar] == [(1.75, 0.0)]


def test_bad_documents_are_rejected_alone(spark):
    day = 19_700 * DAY_MS
    good = json.dumps({"prices": [[day, 2.0]], "total_volumes": [[day, 1.0]]})
    null_price = json.dumps({"prices": [[day, None]], "total_volumes": []})
    bad_volume = json.dumps({"prices": [[day, 3.0]], "total_volumes": [[day, "x"]]})
    short_point = json.dumps({"prices": [[day]], "total_volumes": []})
    error_doc = json.dumps({"status": {"error_code": 429}})
    # Made-up truncated document for the test.
    truncated = good[:-5]
    landed = payloads(spark, [("good", good), ("nullp", null_price), ("badv", bad_volume),
                              ("short", short_point), ("err", error_doc), ("cut", truncated)])
    rejected = {r.coin_id: r.reason for r in ing.rejected_crypto_coins(landed).collect()}
    assert rejected == {"nullp": "bad_point", "badv": "bad_point", "short": "bad_point", "cut": "invalid_json"}
    loaded = {r.symbol for r in ing.parse_crypto_charts(landed, NOW).collect()}
    assert loaded == {"GOOD"}


def test_last_volume_with_same_ms_wins(spark):
    day = 19_700 * DAY_MS
    doc = json.dumps({"prices": [[day, 1.0]], "total_volumes": [[day, 5.0], [day, 6.0], [day + 1, 7.0]]})
    points = ing.parse_crypto_charts(payloads(spark, [("c", doc)]), NOW).collect()
    assert [p.volume for p in points] == [6.0]


def target(spark, rows):
    return spark.createDataFrame(rows, RAW_PRICES)


def test_upsert_null_close_keeps_stamp(spark):
    d = dt.date(2024, 1, 2)
    old = dt.datetime(2024, 1, 2, 19, 0, tzinfo=dt.timezone.utc)
    t = target(spark, [("AAA", "stock", d, 1.0, 1.0, 1.0, 5.0, 10.0, old),
                       ("AAA", "stock", d, 1.0, 1.0, 1.0, 6.0, 10.0, old),
                       ("BBB", "stock", d, 1.0, 1.0, 1.0, 7.0, 10.0, old)])
    batch = target(spark, [("AAA", "stock", d, 2.0, 2.0, 2.0, None, 11.0, NOW),
                           ("CCC", "stock", d, 3.0, 3.0, 3.0, 3.0, 1.0, NOW)])
    out = sorted(tuple(r) for r in ing.upsert_prices(t, batch).collect())
    assert out == sorted([("AAA", "stock", d, 2.0, 2.0, 2.0, None, 11.0, old.replace(tzinfo=None)),
                          ("AAA", "stock", d, 2.0, 2.0, 2.0, None, 11.0, old.replace(tzinfo=None)),
                          ("BBB", "stock", d, 1.0, 1.0, 1.0, 7.0, 10.0, old.replace(tzinfo=None)),
                          ("CCC", "stock", d, 3.0, 3.0, 3.0, 3.0, 1.0, NOW.replace(tzinfo=None))])


def test_upsert_is_idempotent_and_empty_batch_is_noop(spark):
    d = dt.date(2024, 1, 2)
    t = target(spark, [("AAA", "stock", d, 1.0, 1.0, 1.0, 5.0, 10.0, None)])
    batch = target(spark, [("AAA", "stock", d, 2.0, 2.0, 2.0, 6.0, 11.0, NOW),
                           ("aaa", "stock", d, 3.0, 3.0, 3.0, 3.0, 1.0, NOW)])
    once = ing.upsert_prices(t, batch)
    twice = ing.upsert_prices(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 2
    empty = spark.createDataFrame([], RAW_PRICES)
    assert sorted(map(tuple, ing.upsert_prices(t, empty).collect())) == sorted(map(tuple, t.collect()))


def test_upsert_changes_lists_columns(spark):
    d = dt.date(2024, 1, 2)
    t = target(spark, [("AAA", "stock", d, 1.0, 1.0, None, 5.0, 10.0, None),
                       ("BBB", "stock", d, 1.0, 1.0, 1.0, 5.0, 10.0, None)])
    batch = target(spark, [("AAA", "stock", d, 1.0, 2.0, 1.0, 5.0, 10.0, NOW),
                           ("BBB", "stock", d, 1.0, 1.0, 1.0, 5.0, 10.0, NOW)])
    got = [(r.symbol, r.changed) for r in ing.upsert_changes(t, batch).collect()]
    assert got == [("AAA", ["high", "low"])]
