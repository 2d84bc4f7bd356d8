"""Steps shared by the corpus operators: ranges with running totals, and the connected
components of a table of links."""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.session import materialize


def keeps_columns(*used: str):
    """Let an operator see only the columns ``used`` of its first argument, with the others in one
    column beside them, and put these back whatever their names are."""
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def call(docs: DataFrame, *args, **settings) -> DataFrame:
            others = [c for c in docs.columns if c not in used]
            if not others:
                return operator(docs, *args, **settings)
            packed = docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others"))
            found = operator(packed, *args, **settings)
            added = [c for c in found.columns if c not in packed.columns]
            back = [F.col(f"_others.`{c}`").alias(c) if c in others else F.col(c) for c in docs.columns if c not in added]
            return found.select(*back, *added)
        return call
    return wrap


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are range-partitioned by ``order`` (a total order, so that no key is too large
    for a partition) and written once; only one total per partition is gathered.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "ranges")
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    return (ranged.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(starts), "_range")  # one row per partition
            .withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start"))


def components(links: DataFrame, label: str = "links") -> DataFrame:
    """Connected components of links ``(a, b)``: a row ``(id, component)`` for each id
    that has a link to another, ``component`` being the smallest id reachable.

    Links are rewired towards smaller neighbours, larger ends and smaller ends in turn,
    until every id points at its component (Kiveris et al., 2014). Minima are taken
    map-side and the joins have one row per id on one side, so a hub with very many
    links is split by adaptive execution.
    """
    now = materialize(_down(links.where("a <> b")), label)
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        wide = now.join(least, now.b == least.k).select("a", F.col("m").alias("b"))
        wide = _down(wide.where("a <> b"))
        least = wide.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
        close = (wide.join(least, wide.a == least.k)
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.*"))
        now = materialize(_down(close.where("a <> b")), label)
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return roots.union(now.select("a", "b"))
        seen = state


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def possibly_in(ids: DataFrame, bits: int = 24) -> Callable[[Column], Column]:
    """A test that holds for every id in ``ids`` (one column) and for few others.

    It sends a bitmap of ``2^bits`` hashed ids to the executors, so rows that a join would
    drop needn't be shuffled first. The bitmap's size is fixed; more ids than it has room
    for only let more rows through to the join.
    """
    slot = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("long")), F.lit(1 << bits))
    words = (ids.select(slot.alias("s")).groupBy(F.shiftright("s", 5).alias("w"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(s % 32 as int))")).alias("b")))
    bitmap = np.zeros(1 << (bits - 5), np.uint32)
    for w, b in words.toLocalIterator():
        bitmap[w] = b
    sent = ids.sparkSession.sparkContext.broadcast(bitmap)

    def test(slots: pa.Array) -> pa.Array:
        s = slots.fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array((sent.value[s >> 5] >> (s & 31).astype(np.uint32) & 1).astype(bool))

    check = F.arrow_udf(test, "boolean")
    return lambda column: check(F.pmod(F.xxhash64(column.cast("long")), F.lit(1 << bits)))
