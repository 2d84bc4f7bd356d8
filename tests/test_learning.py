"""The learning jobs on made-up inputs with a planted pattern, scored on
held-out data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pricebars.operators import learning
from pricebars.schemas import API_REQUESTS, RAW_PRICES


def test_direction_model_learns_a_planted_pattern(spark):
    # Made-up bars: after a fall the next close rises, after a rise it falls.
    rng = random.Random(5)
    rows = []
    for s in range(6):
        price = 100.0
        for i in range(160):
            step = rng.uniform(0.5, 2.0)
            price = price + step if i % 2 == 0 else price - step
            d = dt.date(2020, 1, 1) + dt.timedelta(days=i)
            rows.append((f"S{s}", "stock", d, price, price, price, round(price, 6), 1.0, None))
    out = learning.learn_next_day_direction(spark.createDataFrame(rows, RAW_PRICES))
    acc = out.agg(F.avg((F.col("rises") == F.col("predicted")).cast("double"))).first()[0]
    assert out.count() > 50
    assert acc > 0.9
    assert out.where((F.col("p_rise") < 0) | (F.col("p_rise") > 1)).count() == 0


def test_bursty_client_is_bot_like(spark):
    t0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    rows, rid = [], 0
    for c in range(30):
        for i in range(5):
            rows.append((rid, t0 + dt.timedelta(minutes=37 * i + c), "GET", "/api/prices/AAA", None,
                         f"10.0.0.{c}", None, None, "agent"))
            rid += 1
    for i in range(400):
        rows.append((rid, t0 + dt.timedelta(seconds=i * 0.1), "GET", "/api/prices/AAA", None,
                     "192.0.2.99", None, None, "bot"))
        rid += 1
    out = learning.cluster_clients_by_behaviour(spark.createDataFrame(rows, API_REQUESTS), k=2)
    labels = {r.client: r.behaviour for r in out.collect()}
    assert labels["192.0.2.99"] == "bot-like"
    assert sum(1 for v in labels.values() if v == "bot-like") == 1
