"""Watchlists folded from the add/remove change log.

Per user, changes apply in ``seq`` order: 'add' appends a symbol if absent,
'remove' deletes it if present. Because both are idempotent per symbol, the final
list needs no sequential replay: a symbol is listed when its last change is an
add, and its position follows the first add after its last remove. Everything is
a grouped aggregation on (uid, symbol), reduced map-side, so a hot symbol or a
noisy user never lands whole in one task; only the final per-user numbering is a
window, over that user's listed symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.ordering import with_position
from pricebars.functions.text import clean_symbol
from pricebars.operators.suggestions import make_best_fits
from pricebars.session import materialize

ACTIONS = ("add", "remove")
CHART_RANGES = (30, 90, 180, 365)
BLOCK = 512  # symbols that all lists are compared with at a time


def clean_changes(changes: DataFrame) -> DataFrame:
    """Trimmed, upper-cased symbols; blank symbols and unknown actions dropped.
    Repeated rows need no removal: they change nothing in the fold."""
    return (changes.select("uid", "action", clean_symbol("symbol").alias("symbol"), "seq")
            .where(F.col("symbol").isNotNull() & F.col("action").isin(*ACTIONS)))


def watchlist_state(changes: DataFrame) -> DataFrame:
    """Each user's current list: (uid, 1-based position, symbol)."""
    c = clean_changes(changes)
    last = c.groupBy("uid", "symbol").agg(
        F.max(F.when(F.col("action") == "remove", F.col("seq"))).alias("_last_remove"),
        F.max_by("action", "seq").alias("_last_action"))
    listed = last.where(F.col("_last_action") == "add").select("uid", "symbol", "_last_remove")
    adds = c.where(F.col("action") == "add").join(listed, ["uid", "symbol"], "inner")
    since = adds.where(F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove")))
    first_add = since.groupBy("uid", "symbol").agg(F.min("seq").alias("_added"))
    w = Window.partitionBy("uid").orderBy("_added")
    return first_add.select("uid", F.row_number().over(w).cast("int").alias("position"), "symbol")


def user_watchlists(state: DataFrame, users: DataFrame) -> DataFrame:
    """The current list of each user in ``users`` (uid), in order; empty without one."""
    lists = (state.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("position", "symbol"))).alias("_l"))
             .select("uid", F.col("_l.symbol").alias("_symbols")))
    return (users.select("uid").where(F.col("uid").isNotNull()).distinct().join(lists, "uid", "left")
            .select("uid", F.coalesce("_symbols", F.array().cast("array<string>")).alias("symbols")))


def watchlist_popularity(state: DataFrame) -> DataFrame:
    """How many users list each symbol."""
    return state.groupBy("symbol").agg(F.count_distinct("uid").alias("watchers"))


def watchlist_unknown_symbols(state: DataFrame, prices: DataFrame) -> DataFrame:
    """Listed symbols that match no stored symbol exactly."""
    stored = prices.select("symbol").distinct()
    return state.join(stored, "symbol", "left_anti").select("uid", "position", "symbol")


def watchlist_latest(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Each listed symbol with its latest snapshot (NULLs when there is none)."""
    snap = latest.select("symbol", "date", "latest_close", "rsi_14", "trend_signal")
    return (state.join(snap, "symbol", "left")
            .select("uid", "position", "symbol", "date", "latest_close", "rsi_14", "trend_signal"))


def watchlist_history(changes: DataFrame) -> DataFrame:
    """One row for each stay of a symbol on a user's list, from the 'add' that put it there to the
    'remove' that took it off (NULL while it is still listed).

    Only changes of direction count: an 'add' after an 'add' changes nothing, which covers
    repeated rows as well.
    """
    w = Window.partitionBy("uid", "symbol").orderBy("seq")
    c = (changes.select("uid", "action", clean_symbol("symbol").alias("symbol"), "seq", "ts")
         .where(F.col("symbol").isNotNull() & F.col("action").isin(*ACTIONS)))
    turns = c.withColumn("_before", F.coalesce(F.lag("action").over(w), F.lit("remove"))).where("action <> _before")
    stays = turns.withColumn("to_seq", F.lead("seq").over(w)).withColumn("to_ts", F.lead("ts").over(w))
    return stays.where("action = 'add'").select("uid", "symbol", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"),
                                                "to_seq", "to_ts")


def lists_as_of(history: DataFrame, seq: int) -> DataFrame:
    """Every user's list right after change ``seq``: (uid, 1-based position, symbol)."""
    listed = history.where((F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq)))
    w = Window.partitionBy("uid").orderBy("from_seq")
    return listed.select("uid", F.row_number().over(w).cast("int").alias("position"), "symbol")


def watchlist_alerts(state: DataFrame, signals: DataFrame) -> DataFrame:
    """The signals (symbol, date, alert) of the symbols on each user's list."""
    return state.select("uid", "symbol").distinct().join(signals, "symbol").select("uid", "symbol", "date", "alert")


def watchlist_performance(state: DataFrame, closes: DataFrame, as_of, ranges=CHART_RANGES) -> DataFrame:
    """Per user and range of days: the listed symbols, those with a price before the range and a later
    one in it, and the mean, least and greatest growth of these.

    ``closes`` has one close per symbol and date. A symbol's prices are reduced to one row with a
    growth for each range before they meet the lists.
    """
    end = F.lit(as_of).cast("date")
    old = {n: F.when(F.col("date") <= F.date_sub(end, n), F.struct("date", "close")) for n in ranges}
    last = closes.where((F.col("close") > 0) & (F.col("date") <= end)).groupBy("symbol").agg(
        F.max(F.struct("date", "close")).alias("_end"), *[F.max(old[n]).alias(f"_start_{n}") for n in ranges])
    growth = last.select("symbol", *[F.when(F.col("_end.date") > F.col(f"_start_{n}.date"), F.col("_end.close") / F.col(f"_start_{n}.close"))
                                     .alias(f"_{n}") for n in ranges])
    users = state.join(growth, "symbol", "left").groupBy("uid").agg(F.count(F.lit(1)).alias("listed"), *[
        F.struct(F.lit(n).alias("days"), F.count(f"_{n}").alias("counted"), F.avg(f"_{n}").alias("mean_growth"),
                 F.min(f"_{n}").alias("worst_growth"), F.max(f"_{n}").alias("best_growth")).alias(f"_{n}") for n in ranges])
    return (users.select("uid", "listed", F.inline(F.array(*[f"_{n}" for n in ranges]))).where("counted > 0")
            .select("uid", "days", "listed", "counted", "mean_growth", "worst_growth", "best_growth"))


def recommend_symbols(state: DataFrame, prices: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` stored symbols that best fit each user's list and aren't on it, with a score above 0.

    Two symbols are alike by the lists that hold both, over the root of the product of the lists
    that hold each; so symbols that everybody watches don't crowd out the rest. A symbol's score is
    its summed likeness to the symbols on the list. Users with equal lists share one computation.

    Most lists have some likeness to most symbols, so neither likenesses nor scores are rows of their
    own: each list goes once to every block of symbols, and only its best ones of a block come back.
    """
    listed = state.join(prices.select("symbol").distinct(), "symbol", "left_semi").select("uid", "symbol").distinct()
    listed = materialize(listed, "listed")
    codes = with_position(listed.select("symbol").distinct(), [F.col("symbol")], "code")
    codes = materialize(codes.select("symbol", (F.col("code") - 1).alias("code")), "listed-symbols")
    users = materialize(listed.join(codes, "symbol").groupBy("uid").agg(F.array_sort(F.collect_list("code")).alias("symbols")), "user-lists")
    lists = materialize(users.groupBy("symbols").agg(F.count(F.lit(1)).alias("users"))
                        .withColumn("list", F.monotonically_increasing_id()), "different-lists")
    symbols = codes.count()
    blocks = max(1, -(-symbols // BLOCK))
    dealt = (lists.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "list", "users", "symbols")
             .select("block", F.explode(F.array(F.lit(False), F.lit(True))).alias("scored"), "list", "users", "symbols")
             .repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "scored"))
    fits = dealt.mapInArrow(make_best_fits(symbols, BLOCK, n), "list long, code long, score long")
    best = Window.partitionBy("list").orderBy(F.desc("score"), "code")
    top = fits.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n)
    return (users.join(lists.select("symbols", "list"), "symbols").select("uid", "list").join(top, "list").join(codes, "code")
            .select("uid", "rank", "symbol", (F.col("score") / 1e6).alias("score")))
