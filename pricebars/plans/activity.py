"""Watchlist and request-log jobs over the stored logs."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from pricebars.operators import indicators as ind
from pricebars.operators import quality as q
from pricebars.operators import reads as rd
from pricebars.operators import requests as rq
from pricebars.operators import watchlist as wl
from pricebars.plans.clock import AS_OF
from pricebars.session import new_work_dir
from pricebars.sources.tables import append_new, create_tables, read_table

CLASSIFY_COLUMNS = ["request_id", "route", "symbol", "days", "valid"]


def _changes(spark, root):
    return read_table(spark, root, "watchlist_changes")


def _requests(spark, root):
    return read_table(spark, root, "api_requests")


def watchlist_state(spark: SparkSession, root: str) -> DataFrame:
    return wl.watchlist_state(_changes(spark, root))


def user_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """The lists of all users that asked for theirs."""
    users = rq.with_route(_requests(spark, root)).where("route = 'watchlist_get'").select("uid").distinct()
    return wl.user_watchlists(wl.watchlist_state(_changes(spark, root)), users)


def watchlist_popularity(spark: SparkSession, root: str) -> DataFrame:
    return wl.watchlist_popularity(wl.watchlist_state(_changes(spark, root)))


def watchlist_unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    return wl.watchlist_unknown_symbols(wl.watchlist_state(_changes(spark, root)),
                                        read_table(spark, root, "raw_prices"))


def watchlist_latest(spark: SparkSession, root: str) -> DataFrame:
    latest = rd.latest_indicators(read_table(spark, root, "technical_indicators"),
                                  read_table(spark, root, "raw_prices"))
    return wl.watchlist_latest(wl.watchlist_state(_changes(spark, root)), latest)


def admit_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.admit_requests(_requests(spark, root))


def admit_watchlist_writes(spark: SparkSession, root: str) -> DataFrame:
    return rq.admit_watchlist_writes(_requests(spark, root))


def classify_requests(spark: SparkSession, root: str) -> DataFrame:
    return rq.classify_requests(_requests(spark, root)).select(*CLASSIFY_COLUMNS)


def symbol_demand_daily(spark: SparkSession, root: str) -> DataFrame:
    return rq.symbol_demand_daily(_requests(spark, root))


def client_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return rq.client_rejection_summary(_requests(spark, root))


def quota_pressure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per client and day: rejections and the minutes in which the limit was hit."""
    return rq.quota_pressure_daily(_requests(spark, root))


def replay_response_status(spark: SparkSession, root: str) -> DataFrame:
    latest = rd.latest_indicators(read_table(spark, root, "technical_indicators"),
                                  read_table(spark, root, "raw_prices"))
    return rq.replay_response_status(_requests(spark, root), latest.select("symbol").distinct())


def approx_distinct_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    return rq.approx_distinct_clients_daily(_requests(spark, root))


def approx_top_requested_symbols(spark: SparkSession, root: str) -> DataFrame:
    return rq.approx_top_requested_symbols(rq.classify_requests(_requests(spark, root)))


def cluster_clients_by_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """API clients grouped by request rate, burstiness and route mix."""
    from pricebars.operators.learning import cluster_clients_by_behaviour as cluster
    return cluster(_requests(spark, root))


def traffic_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per client per UTC minute over the whole stored log."""
    return rq.traffic_per_minute(_requests(spark, root))


def watchlist_history(spark: SparkSession, root: str) -> DataFrame:
    return wl.watchlist_history(_changes(spark, root))


def store_watchlist_alerts(spark: SparkSession, root: str, store: str, as_of=AS_OF) -> None:
    """Tell users what the newest bars of their symbols signal: append the alerts to
    ``{store}/watchlist_alerts``. Symbols without a recent bar give none. A rerun over the same
    bars stores no alert again."""
    create_tables(spark, store)
    prices = read_table(spark, root, "raw_prices")
    current = prices.join(q.stale_symbols(prices, as_of).select("symbol"), "symbol", "left_anti")
    alerts = wl.watchlist_alerts(wl.watchlist_state(_changes(spark, root)), ind.newest_signals(current))
    append_new(alerts, store, "watchlist_alerts", ["uid", "symbol", "date", "alert"], as_of - dt.timedelta(days=q.STALE_MAX_AGE))


def watchlist_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The alerts that a first run over the tables in ``root`` stores."""
    store = new_work_dir(spark, "alerts")
    store_watchlist_alerts(spark, root, store, as_of)
    return read_table(spark, store, "watchlist_alerts")


def cache_replay_daily(spark: SparkSession, root: str) -> DataFrame:
    """How many reads the API's caches would have saved each day."""
    requests = _requests(spark, root)
    none = spark.createDataFrame([], "symbol string")  # snapshots matter to other routes only
    answered = rq.replay_response_status(requests, none, keep=("ts", "uid"), routes=rq.CACHED_ROUTES).where("status = 200")
    return rq.cache_replay_daily(answered)


def watchlist_performance(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How the symbols on every user's list did over the dashboard's chart ranges."""
    return wl.watchlist_performance(watchlist_state(spark, root), ind.daily_close(read_table(spark, root, "raw_prices")), as_of)


def recommend_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that each user may want to watch next."""
    return wl.recommend_symbols(watchlist_state(spark, root), read_table(spark, root, "raw_prices"))


def share_request_log(spark: SparkSession, root: str, key: bytes | None = None, path: str | None = None) -> DataFrame:
    """Write a copy of the request log for outsiders to ``path`` (a new folder if not given), without
    clients and users. Runs with the same ``key`` give the same codes; without one, a new random key
    is used and forgotten, and nobody can link the copy to another one."""
    path = path or f"{new_work_dir(spark, 'shared')}/requests.parquet"
    copy = rq.shareable_requests(_requests(spark, root), read_table(spark, root, "raw_prices"), key or secrets.token_bytes(32))
    copy.write.parquet(path)
    return spark.read.parquet(path)
