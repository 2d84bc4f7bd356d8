"""Jobs over the API request log: routes, rate-limit replay and traffic reports.

Rate limiting is a sliding window per client: a request is rejected when the
client already has ``limit`` admitted requests in the last 60 seconds (one exactly
60 seconds old still counts), and rejected requests use no quota. Each decision
depends on earlier decisions, but only where a client comes near its limit. Requests
are therefore counted per client and window-long slot: where a slot and the one before
hold no more than the limit together, every request is admitted. Only the busy spells
between such slots are replayed in order.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.text import client_of
from pricebars.operators import scans
from pricebars.operators.reads import MAX_DAYS, MIN_DAYS

LIMIT = 240
WATCHLIST_LIMIT = 20
WINDOW_SECONDS = 60
EXEMPT_PATHS = ("/health",)
DEFAULT_DAYS = 90
SYMBOL_ROUTES = ("prices", "indicators", "latest")
WATCHLIST_ROUTES = ("watchlist_get", "watchlist_add", "watchlist_remove")


def unique_requests(requests: DataFrame) -> DataFrame:
    """Requests logged twice carry the same id; keep one."""
    return requests.dropDuplicates(["request_id"])


def with_client(requests: DataFrame) -> DataFrame:
    return requests.withColumn("client", client_of())


def slot_of(ts_us: Column, window_s: int) -> Column:
    """The number of the window-long slot of time that a request falls in."""
    return F.floor(ts_us / F.lit(window_s * 1_000_000))


def _slots():
    """A client's slots in order: one row for each slot with requests."""
    return Window.partitionBy("client").orderBy("slot")


def run_start(starts: Column) -> Column:
    """The latest slot up to this one, of the same client, at which ``starts`` holds."""
    return F.max(F.when(starts, F.col("slot"))).over(_slots().rowsBetween(Window.unboundedPreceding, 0))


def follows_gap() -> Column:
    """Whether the client sent nothing in the slot before, so that its quota is whole again."""
    return ~F.lag("slot").over(_slots()).eqNullSafe(F.col("slot") - 1)


def busy_spells(rows: DataFrame, limit: int, write_limit: int | None) -> DataFrame:
    """The slots (client, slot) whose requests need a replay, each with the first slot of its
    ``spell``.

    A slot is calm if it and the one before hold at most ``limit`` requests (and at most
    ``write_limit`` writes): any window that ends in it is then within the quota. A spell is
    a run of slots that are not calm, after the calm slot before it, whose requests are the
    state that the spell starts from. Copies of a request count here, which can only
    make a slot look busier than it is.
    """
    counts = (rows.where(F.col("slot").isNotNull()).groupBy("client", "slot")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_write").alias("writes")))
    two = _slots().rangeBetween(-1, 0)
    calm = F.sum("n").over(two) <= limit
    if write_limit is not None:
        calm = calm & (F.sum("writes").over(two) <= write_limit)
    x = counts.withColumn("calm", calm).withColumn("gap", follows_gap())
    leads_in = (F.lead("slot").over(_slots()) == F.col("slot") + 1) & ~F.lead("calm").over(_slots())
    x = x.withColumn("replayed", ~F.col("calm") | F.coalesce(leads_in, F.lit(False)))
    x = x.withColumn("spell", run_start(F.col("replayed") & (F.col("calm") | F.col("gap"))))
    return x.where("replayed").select("client", "slot", "spell")


def replay_quota(rows: DataFrame, limit: int, window_s: int = WINDOW_SECONDS,
                 write_limit: int | None = None, only: Column | None = None) -> DataFrame:
    """Add ``admitted`` to requests (request_id, client, ts_us, is_write, counted, and any
    others), and ``write_admitted`` (NULL unless an admitted write) with ``write_limit``.

    Requests that are not ``counted`` are admitted and use no quota. Copies of a request
    become one. A spell is replayed by one task as a sorted stream, of which only the
    admitted times of the last window are held in memory, however long it lasts. Requests that
    don't meet ``only`` use quota, but are not returned; outside spells they needn't move.
    """
    only = F.lit(True) if only is None else only
    keep = [c for c in rows.columns if c not in ("ts_us", "is_write", "counted")]
    x = rows.withColumn("slot", F.when(F.col("counted"), slot_of(F.col("ts_us"), window_s)))
    x = x.join(busy_spells(x, limit, write_limit), ["client", "slot"], "left")
    busy = unique_requests(x.where(F.col("spell").isNotNull()))
    free = unique_requests(x.where(F.col("spell").isNull() & only)).withColumn("admitted", F.lit(True))
    added = ["admitted"]
    if write_limit is not None:
        free = free.withColumn("write_admitted", F.when(F.col("is_write") & F.col("counted"), F.lit(True)))
        added.append("write_admitted")
    types = dict(rows.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"{c} boolean" for c in added])
    order = ["client", "spell", "ts_us", "request_id"]
    decided = (busy.select(*keep, "ts_us", "is_write", "spell").repartition("client", "spell")
               .sortWithinPartitions(*order)
               .mapInArrow(scans.make_quota_scan(limit, window_s * 1_000_000, write_limit, tuple(keep)), schema))
    return free.select(*keep, *added).unionByName(decided.where(only))


def is_write(method: str = "method", path: str = "path"):
    """Watchlist writes: POST /api/watchlist and DELETE /api/watchlist/<symbol>."""
    m, p = F.col(method), F.col(path)
    return ((m == "POST") & (p == "/api/watchlist")) | ((m == "DELETE") & p.startswith("/api/watchlist/"))


def admit_requests(requests: DataFrame, limit: int = LIMIT, window_s: int = WINDOW_SECONDS,
                   exempt=EXEMPT_PATHS, write_limit: int | None = None, keep=(), only: Column | None = None) -> DataFrame:
    """Label every logged request admitted or rejected by the per-client limit.

    Exempt paths are always admitted and never counted. With ``write_limit``, watchlist
    writes with a user that pass the first quota are also held against a second one
    (``write_admitted``, NULL for other requests). Columns in ``keep`` are carried along.
    ``only`` is a condition on these that tells which requests to return.
    """
    rows = with_client(requests).select(
        "request_id", "client", *keep, F.unix_micros("ts").alias("ts_us"),
        (is_write() & F.col("uid").isNotNull()).alias("is_write"), (~F.col("path").isin(*exempt)).alias("counted"))
    out = replay_quota(rows, limit, window_s, write_limit, only)
    added = ["admitted"] + (["write_admitted"] if write_limit is not None else [])
    return out.select("request_id", "client", *added, *keep)


def admit_watchlist_writes(requests: DataFrame, limit: int = WATCHLIST_LIMIT,
                           window_s: int = WINDOW_SECONDS) -> DataFrame:
    """The second quota: watchlist writes that passed the general limit and carry a
    user, replayed against ``limit`` writes per client per window."""
    both = admit_requests(requests, window_s=window_s, write_limit=limit)
    return (both.where(F.col("write_admitted").isNotNull())
            .select("request_id", "client", F.col("write_admitted").alias("admitted")))


_SEG = r"[^/]+"


def with_route(requests: DataFrame) -> DataFrame:
    """Add the route, requested symbol (upper-cased), day range and whether it is valid."""
    m, p = F.col("method"), F.col("path")
    route = (F.when((m == "GET") & p.rlike(f"^/api/prices/{_SEG}$"), "prices")
             .when((m == "GET") & p.rlike(f"^/api/indicators/{_SEG}$"), "indicators")
             .when((m == "GET") & p.rlike(f"^/api/indicators/{_SEG}/latest$"), "latest")
             .when((m == "GET") & (p == "/api/symbols"), "symbols")
             .when((m == "GET") & (p == "/api/watchlist"), "watchlist_get")
             .when((m == "POST") & (p == "/api/watchlist"), "watchlist_add")
             .when((m == "DELETE") & p.rlike(f"^/api/watchlist/{_SEG}$"), "watchlist_remove")
             .when((m == "GET") & (p == "/health"), "health")
             .otherwise("other"))
    seg = F.regexp_extract(p, r"^/api/(?:prices|indicators|watchlist)/([^/]+)", 1)
    x = requests.withColumn("route", route)
    rt = F.col("route")
    has_symbol = rt.isin("prices", "indicators", "latest", "watchlist_remove")
    values = F.regexp_extract_all(F.coalesce(F.col("query"), F.lit("")), F.lit(r"(?:^|&)days=([^&]*)"), F.lit(1))
    given = F.size(values) > 0
    raw = F.element_at(values, -1)
    is_int = F.coalesce(raw.rlike(r"^[+-]?[0-9]+$"), F.lit(False))
    as_int = F.when(is_int, raw.try_cast("int"))  # NULL, and out of range, when too large
    days_route = rt.isin("prices", "indicators")
    days = F.when(days_route, F.when(given, as_int).otherwise(F.lit(DEFAULT_DAYS)))
    valid = F.when(days_route, days.isNotNull() & days.between(MIN_DAYS, MAX_DAYS)).otherwise(F.lit(True))
    return x.withColumns({"symbol": F.when(has_symbol, F.upper(seg)), "days": days.cast("int"), "valid": valid,
                          "_days_not_int": days_route & given & ~is_int})


def classify_requests(requests: DataFrame) -> DataFrame:
    """Each request's route, symbol, day range and whether it is valid."""
    return with_route(unique_requests(requests)).select("request_id", "route", "symbol", "days", "valid", "_days_not_int")


def symbol_demand_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and symbol: admitted, valid symbol requests and distinct clients."""
    x = admit_requests(with_route(requests), keep=("ts", "route", "symbol", "valid"))
    x = x.where(F.col("admitted") & F.col("valid") & F.col("route").isin(*SYMBOL_ROUTES))
    return x.groupBy(F.to_date("ts").alias("day"), "symbol").agg(F.count(F.lit(1)).alias("requests"),
                                          F.count_distinct("client").alias("clients"))


def client_rejection_summary(requests: DataFrame) -> DataFrame:
    """Per client: requests, admitted, rejected, first and last request time."""
    return admit_requests(requests, keep=("ts",)).groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("admitted"), 1)).alias("admitted"),
        F.count(F.when(~F.col("admitted"), 1)).alias("rejected"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def quota_pressure_daily(requests: DataFrame) -> DataFrame:
    """Per client and UTC day with at least one rejection: rejected requests, the
    number of distinct UTC minutes in which the client hit the limit, and the
    first and last rejection. Shows how long an abusive client stayed throttled."""
    x = admit_requests(requests, keep=("ts",)).where(~F.col("admitted"))
    return x.groupBy("client", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct(F.date_trunc("minute", "ts")).alias("minutes_limited"),
        F.min("ts").alias("first_rejected"), F.max("ts").alias("last_rejected"))


def replay_response_status(requests: DataFrame, latest_symbols: DataFrame, keep=(), routes=None) -> DataFrame:
    """The HTTP status each logged request got: 429 over quota, 404 unknown route,
    422/400 bad ``days``, 401 anonymous watchlist call, 429 over the write quota,
    404 no snapshot for 'latest', else 200. CORS preflights are left out. Columns in ``keep`` are
    carried along. ``routes`` names the routes to return, if not all."""
    decided = admit_requests(with_route(requests), write_limit=WATCHLIST_LIMIT,
                             keep=("method", "uid", "route", "symbol", "valid", "_days_not_int",
                                   *(c for c in keep if c != "uid")),
                             only=None if routes is None else F.col("route").isin(*routes))
    x = (decided.where(F.col("method") != "OPTIONS")
          .join(latest_symbols.select("symbol", F.lit(True).alias("_has_latest")), "symbol", "left"))
    rt = F.col("route")
    days_route = rt.isin("prices", "indicators")
    status = (F.when(~F.col("admitted"), 429)
              .when(rt == "other", 404)
              .when(days_route & F.col("_days_not_int"), 422)
              .when(days_route & ~F.col("valid"), 400)
              .when(rt.isin(*WATCHLIST_ROUTES) & F.col("uid").isNull(), 401)
              .when(rt.isin(*WATCHLIST_ROUTES) & (F.col("write_admitted") == F.lit(False)), 429)
              .when((rt == "latest") & F.col("_has_latest").isNull(), 404)
              .otherwise(200))
    return x.select("request_id", "route", status.cast("int").alias("status"), *keep)


#: Routes that read or change what the API caches.
CACHED_ROUTES = ("symbols", *WATCHLIST_ROUTES)
#: Seconds that an entry of each of the API's caches lives.
CACHE_SECONDS = {"symbols": 300, "watchlist": 30}


def cache_replay_daily(answered: DataFrame) -> DataFrame:
    """Per UTC day and cache: reads, hits and misses of one server that answers the whole log.

    ``answered`` has ``request_id, route, ts, uid`` of successful requests. The symbol list is one
    entry for everyone, a watchlist one for each user, which a change of the list deletes. What a
    read finds depends on the read that filled the entry, but never across a time in which an
    entry would have expired. Spells between such gaps are replayed side by side, each as a
    sorted stream of which only the entry's age is held.
    """
    route = F.col("route")
    x = answered.select(
        "request_id", F.unix_micros("ts").alias("ts_us"), F.when(route == "symbols", "").otherwise(F.col("uid")).alias("entry"),
        F.when(route == "symbols", "symbols").when(route.isin(*WATCHLIST_ROUTES), "watchlist").alias("cache"),
        route.isin("symbols", "watchlist_get").alias("is_read")).where("cache is not null")
    lives = F.when(F.col("cache") == "symbols", CACHE_SECONDS["symbols"]).otherwise(CACHE_SECONDS["watchlist"]) * 1_000_000
    x = x.withColumn("slot", F.floor(F.col("ts_us") / lives))
    key = ["cache", "entry"]
    slots = Window.partitionBy(*key).orderBy("slot")
    gap = ~F.lag("slot").over(slots).eqNullSafe(F.col("slot") - 1)
    spells = (x.select(*key, "slot").distinct().withColumn("_gap", gap)
              .withColumn("spell", F.max(F.when(F.col("_gap"), F.col("slot"))).over(slots)).drop("_gap"))
    replayed = (x.join(spells, [*key, "slot"]).repartition(*key, "spell").sortWithinPartitions(*key, "spell", "ts_us", "request_id")
                .mapInArrow(scans.make_cache_scan({c: s * 1_000_000 for c, s in CACHE_SECONDS.items()}),
                            "day int, cache string, reads long, hits long"))
    return (replayed.groupBy(F.date_from_unix_date("day").alias("day"), "cache").agg(F.sum("reads").alias("reads"), F.sum("hits").alias("hits"))
            .withColumn("misses", F.col("reads") - F.col("hits")))


def approx_distinct_clients_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct clients per UTC day from a HyperLogLog++ sketch."""
    r = with_client(unique_requests(requests))
    return r.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("client", rsd).cast("double").alias("clients_estimate"))


def approx_top_requested_symbols(classified: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested symbols. Counts per symbol are reduced map-side and
    the top ``k`` is taken per partition before one small merge, so the counts are
    exact, which meets any approximation bound."""
    c = classified.where(F.col("route").isin(*SYMBOL_ROUTES))
    counts = c.groupBy("symbol").agg(F.count(F.lit(1)).cast("double").alias("requests_estimate"))
    return counts.orderBy(F.col("requests_estimate").desc(), F.col("symbol")).limit(k)


def traffic_per_minute(requests: DataFrame) -> DataFrame:
    """Distinct requests per client per UTC minute."""
    r = with_client(unique_requests(requests))
    return (r.groupBy("client", F.window("ts", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests")))


def shareable_requests(requests: DataFrame, prices: DataFrame, key: bytes) -> DataFrame:
    """The log without anything that tells who sent a request: route, stored symbol, day range and
    codes for client and user.

    Codes are keyed hashes (HMAC-SHA-256), so equal originals have equal codes, and nobody without
    the key can find an original by trying all addresses. The key travels with the Python function:
    as part of a SQL expression it would show in plans and event logs.
    """
    def coded(kind: bytes):
        @F.pandas_udf("string")
        def code(originals: pd.Series) -> pd.Series:
            distinct = {o: hmac.digest(key, kind + o.encode(), "sha256").hex() for o in originals.dropna().unique()}
            return originals.map(distinct).astype(object).where(originals.notna(), None)
        return code

    x = with_client(with_route(unique_requests(requests)))
    stored = prices.select("symbol").distinct().withColumn("_stored", F.col("symbol"))
    return x.join(stored, "symbol", "left").select(
        "request_id", "ts", "route", F.col("_stored").alias("symbol"), "days", "valid",
        coded(b"client:")("client").alias("client_code"), coded(b"user:")("uid").alias("user_code"))
