"""Turning landed provider data into stored bars, and merging it in.

Landed stock rows carry one bar per row; landed crypto documents carry whole
price and volume lists. Both become ``raw_prices`` rows with an arrival order
(``seq``, and ``pos`` inside a document) so that the last arrival per key wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.functions.numeric import nan_to_null, rnd
from pricebars.operators.quality import is_anomalous, missing_trading_days
from pricebars.operators.reads import configured_lookup
from pricebars.schemas import RAW_PRICES

BAR_COLUMNS = [f.name for f in RAW_PRICES.fields]
VALUE_COLUMNS = ["asset_type", "open", "high", "low", "close", "volume"]
KEY = ["symbol", "date"]
DEFAULT_LOOKBACK_DAYS = 365
_DAY_MS = 86_400_000

def normalize_stock_bars(history: DataFrame, now) -> DataFrame:
    """One bar per landed stock row: date as written in the local timestamp, OHLC
    rounded half away from zero to 6 places, volume unrounded, NaN as NULL."""
    def price(c):
        return rnd(nan_to_null(c), 6).alias(c)

    return history.select(
        F.col("symbol"), F.lit("stock").alias("asset_type"),
        F.to_date(F.col("ts")).alias("date"),
        price("open"), price("high"), price("low"), price("close"),
        nan_to_null("volume").alias("volume"),
        F.lit(now).cast("timestamp").alias("ingested_at"),
        F.col("seq").cast("bigint").alias("seq"))


def _elements(documents: Column, field: str) -> Column:
    """The elements of one of a document's lists: whether each is a list of two, whether these
    are numbers, and both as doubles."""
    def element(x: Column) -> Column:
        def number(place: int) -> Column:
            return F.schema_of_variant(F.get(x, place)).rlike("^(BIGINT|DOUBLE|DECIMAL)")

        def value(place: int) -> Column:
            return F.try_variant_get(F.get(x, place), "$", "double")

        return F.struct(F.coalesce(F.size(x) == 2, F.lit(False)).alias("pair"),
                        F.coalesce(number(0), F.lit(False)).alias("ms_ok"), value(0).alias("ms"),
                        F.coalesce(number(1), F.lit(False)).alias("value_ok"), value(1).alias("value"))

    items = F.try_variant_get(documents, f"$[0].{field}", "array<variant>")
    lists = F.transform(F.coalesce(items, F.array().cast("array<variant>")), lambda e: F.try_variant_get(e, "$", "array<variant>"))
    return F.transform(lists, element)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though a function for each element needs it."""
    return F.get(F.transform(F.array(value), use), 0)


def _chart_documents(payloads: DataFrame) -> DataFrame:
    """Each landed document once (copies share ``seq``) with the ``reason`` why it can't be
    loaded, if any, and its ``points``: ms, price and the last volume with exactly that ms.

    Documents are parsed once, strictly, inside a list that ends with their own hash: a text
    that isn't one JSON value can't leave just the two in the list.
    """
    check = F.xxhash64("payload")
    docs = payloads.dropDuplicates(["seq"]).select("seq", "coin_id", "fetched_at", check.alias("_check"), F.try_parse_json(
        F.concat(F.lit("["), F.col("payload"), F.lit(","), check.cast("string"), F.lit("]"))).alias("_v"))
    doc = F.col("_v")
    valid = (F.try_variant_get(doc, "$[1]", "bigint") == F.col("_check")) & F.try_variant_get(doc, "$[2]", "string").isNull()
    docs = docs.select("seq", "coin_id", "fetched_at", F.coalesce(valid, F.lit(False)).alias("_valid"),
                       _elements(doc, "prices").alias("_prices"), _elements(doc, "total_volumes").alias("_volumes"))
    ordered = F.array_sort(F.transform(F.filter("_volumes", lambda v: v.pair & v.ms_ok), lambda v, i: F.struct(
        v.ms.alias("ms"), i.alias("i"), v.value_ok.alias("ok"), v.value.alias("value"))))
    last = _with(ordered, lambda vs: F.filter(vs, lambda v, i: ~F.coalesce(F.get(vs, i + 1).ms == v.ms, F.lit(False))))
    by_ms = F.map_from_entries(F.transform(last, lambda v: F.struct(v.ms, F.struct(v.ok.alias("ok"), v.value.alias("value")))))
    docs = docs.withColumn("points", _with(by_ms, lambda volumes: F.transform("_prices", lambda p: F.struct(
        p.ms.alias("ms"), p.value.alias("price"), F.try_element_at(volumes, p.ms).alias("v")))))
    bad = (F.exists("_prices", lambda p: ~(p.pair & p.ms_ok & p.value_ok)) | F.exists("_volumes", lambda v: ~v.pair)
           | F.exists("points", lambda p: F.coalesce(~p.v.ok, F.lit(False))))
    reason = F.when(~F.col("_valid"), "invalid_json").when(bad, "bad_point")
    return docs.select("seq", "coin_id", "fetched_at", reason.alias("reason"), "points")


def rejected_crypto_coins(payloads: DataFrame) -> DataFrame:
    """Landed documents that cannot be loaded: 'invalid_json' when the text is not
    JSON, 'bad_point' when a list element is not ``[number, number]`` or a matched
    volume is not a number. Documents without prices are not rejected."""
    # Exploded and not filtered, since a filter would be moved before the parsing and repeat it.
    reason = F.explode(F.array_compact(F.array("reason")))
    return _chart_documents(payloads).select("seq", "coin_id", "fetched_at", reason.alias("reason"))


def parse_crypto_charts(payloads: DataFrame, now) -> DataFrame:
    """One bar per price point of every loadable document: upper-cased coin id,
    UTC date of the point's ms, ``open = high = low = close`` at 6 places, the
    exactly matching volume at 2 places or 0."""
    loadable = F.when(F.col("reason").isNull(), F.col("points"))
    x = _chart_documents(payloads).select("seq", "coin_id", F.posexplode(loadable).alias("_pos", "_p"))
    price = rnd(F.col("_p.price"), 6)
    day = F.floor(F.col("_p.ms") / F.lit(_DAY_MS)).cast("int")
    return x.select(
        F.upper("coin_id").alias("symbol"), F.lit("crypto").alias("asset_type"),
        F.date_from_unix_date(day).alias("date"),
        price.alias("open"), price.alias("high"), price.alias("low"), price.alias("close"),
        F.coalesce(rnd(F.col("_p.v.value"), 2), F.lit(0.0)).alias("volume"),
        F.lit(now).cast("timestamp").alias("ingested_at"),
        F.col("seq").cast("bigint").alias("seq"), (F.col("_pos") + 1).cast("int").alias("pos"))


def landed_bars(history: DataFrame, payloads: DataFrame, now) -> DataFrame:
    """Stock rows then crypto rows, with an arrival order ``(_src, seq, pos)``."""
    stocks = normalize_stock_bars(history, now).withColumn("pos", F.lit(0)).withColumn("_src", F.lit(0))
    coins = parse_crypto_charts(payloads, now).withColumn("_src", F.lit(1))
    return stocks.unionByName(coins)


def dedupe_keep_last(rows: DataFrame, keys=KEY, order=("_src", "seq", "pos"),
                     columns=BAR_COLUMNS) -> DataFrame:
    """The last-arriving row per key, all its values kept (NULLs included).

    ``max_by`` is a partial aggregate, so repeated keys are reduced map-side
    before the shuffle instead of all landing in one task.
    """
    values = [c for c in columns if c not in keys]
    last = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order])).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values]).select(*columns)


def dedupe_landed_bars(history: DataFrame, payloads: DataFrame, now) -> DataFrame:
    return dedupe_keep_last(landed_bars(history, payloads, now))


def _mark_target(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows left-joined to the batch values of their key (``_hit``)."""
    b = batch.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS],
                     F.lit(True).alias("_hit"))
    return target.join(b, KEY, "left")


def upsert_prices(target: DataFrame, batch: DataFrame, with_touched: bool = False) -> DataFrame:
    """Merge a batch (one row per key) into stored bars by (symbol, date).

    Matched rows take the batch's values, NULLs included, and keep their own
    ``ingested_at``; every matched row is updated and stays separate. New keys are
    added whole. Nothing is deleted. Written as a left join plus an anti join
    rather than a full outer join, so adaptive execution can split a key that is
    stored many times, and broadcast the batch when it turns out small.
    ``with_touched`` adds ``_touched``: whether the row was inserted or updated.
    """
    marked = _mark_target(target, batch)
    hit = F.col("_hit").isNotNull()
    updated = marked.select(
        "symbol",
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
        "date", "ingested_at", hit.alias("_touched"))
    target_keys = target.select(*KEY).distinct()
    inserted = (batch.join(target_keys, KEY, "left_anti").select(*BAR_COLUMNS)
                .withColumn("_touched", F.lit(True)))
    out = updated.select(*BAR_COLUMNS, "_touched").unionByName(inserted)
    return out if with_touched else out.drop("_touched")


def upsert_changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows the batch would change, with old and new close and the names of
    the differing columns (NULL against a value differs, NULL against NULL not)."""
    marked = _mark_target(target, batch).where(F.col("_hit"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in VALUE_COLUMNS]))
    return (marked.withColumn("changed", changed).where(F.size("changed") > 0)
            .select("symbol", "date", F.col("close").alias("old_close"),
                    F.col("_new_close").alias("new_close"), "changed"))


def ingest_plan(settings: DataFrame, prices: DataFrame, as_of,
                default_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per configured entry: the last stored date of its lookup symbol and how many
    days the next fetch must cover (``default_days`` for an unseen symbol)."""
    entries = configured_lookup(settings)
    last = prices.groupBy("symbol").agg(F.max("date").alias("last_date"))
    x = entries.join(last, "symbol", "left")
    lookback = F.coalesce(F.datediff(F.lit(as_of).cast("date"), F.col("last_date")),
                          F.lit(default_days)).cast("bigint")
    return x.select("asset_type", "entry", "symbol", "last_date", lookback.alias("lookback_days"),
                    (lookback > 0).alias("needs_fetch"))


def repair_fetch_plan(settings: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Per configured entry with damage: its missing weekdays, its dates with a bar that has no close
    or impossible prices, the earliest of both and how many days back from ``as_of`` that is.

    Only configured symbols are examined. Those without bars have no damage.
    """
    entries = configured_lookup(settings)
    bars = prices.join(entries.select("symbol").distinct(), "symbol", "left_semi")
    missing = missing_trading_days(bars).select("symbol", F.col("missing_date").alias("date"), F.lit(True).alias("_missing"))
    broken = bars.where(F.col("close").isNull() | is_anomalous()).select("symbol", "date", F.lit(False).alias("_missing")).distinct()
    damage = missing.unionByName(broken).groupBy("symbol").agg(
        F.count_if("_missing").alias("missing"), F.count_if(~F.col("_missing")).alias("broken"), F.min("date").alias("first_date"))
    back = F.datediff(F.lit(as_of).cast("date"), F.col("first_date")).cast("bigint")
    return entries.join(damage, "symbol").select("asset_type", "entry", "symbol", "missing", "broken", "first_date",
                                                 back.alias("lookback_days"))


def years_to_repair(prices: DataFrame) -> DataFrame:
    """The years in which a key is stored more than once or under a symbol that isn't upper-case."""
    keys = prices.groupBy(F.upper("symbol").alias("_upper"), "date").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("symbol") != F.upper("symbol")).alias("renamed"))
    return keys.where("n > 1 or renamed").select(F.year("date").alias("year")).distinct()


def repair_bars(prices: DataFrame) -> DataFrame:
    """One row per (upper-cased symbol, date); the rows that give way come along unchanged, with a
    true ``set_aside``.

    The latest load stays; on a tie the greatest close, volume, high, low, open and asset type,
    NULL lowest. The row that stays is a maximum, taken map-side, and exact copies are counted
    before they move, so a key that is stored very often isn't sorted in one task.
    """
    rank = F.struct("ingested_at", "close", "volume", "high", "low", "open", "asset_type", "symbol")
    rows = (prices.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_upper", F.upper("symbol")).withColumn("_rank", rank))
    best = rows.groupBy("_upper", "date").agg(F.max("_rank").alias("_best"))
    kept = best.select(F.col("_upper").alias("symbol"), "date", *[F.col(f"_best.{c}").alias(c) for c in BAR_COLUMNS
                                                                  if c not in KEY], F.lit(False).alias("set_aside"))
    left = F.col("_n") - F.when(F.col("_rank").eqNullSafe(F.col("_best")), 1).otherwise(0)
    aside = rows.join(best, ["_upper", "date"]).withColumn("_left", left).where("_left > 0")
    thousands = F.explode(F.sequence(F.lit(0), F.floor((F.col("_left") - 1) / 1000)))
    each = F.explode(F.sequence(F.lit(1), F.least(F.lit(1000), F.col("_left") - F.col("_k") * 1000)))
    aside = aside.withColumn("_k", thousands).withColumn("_i", each)
    return kept.select(*BAR_COLUMNS, "set_aside").unionByName(aside.select(*BAR_COLUMNS, F.lit(True).alias("set_aside")))
