"""Approximate reports against exact values over the small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricebars.operators import requests as rq
from pricebars.plans import activity
from pricebars.sources.tables import read_table


def test_distinct_clients(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    log = rq.with_client(read_table(spark, root, "api_requests"))
    exact = {r.day: r.n for r in log.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("client").alias("n")).collect()}
    got = {r.day: r.clients_estimate for r in activity.approx_distinct_clients_daily(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(got[d] == pytest.approx(n, rel=0.05, abs=1) for d, n in exact.items())


def test_top_symbols(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    seen = rq.classify_requests(read_table(spark, root, "api_requests")).where(F.col("route").isin(*rq.SYMBOL_ROUTES))
    counts = {r["symbol"]: r["count"] for r in seen.groupBy("symbol").count().collect()}
    got = activity.approx_top_requested_symbols(spark, root).collect()
    assert len(got) == min(20, len(counts))
    assert all(r.requests_estimate == counts[r.symbol] for r in got)
    assert min(r.requests_estimate for r in got) >= max([n for s, n in counts.items() if s not in {r.symbol for r in got}], default=0)
