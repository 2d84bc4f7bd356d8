"""Mix sources in chosen proportions by weighted fair queueing.

Each document, shuffled within its source, gets a virtual finish time: the words its
source has sent by its end, over the source's target. All documents are then sorted by
that time and taken until the total budget is spent, so the mix has the right proportions
at every point, not just at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.llm.tables import keeps_columns, running_total
from pricebars.llm.words import Words, slices
from pricebars.session import materialize

#: How often a document can be taken at most.
PASSES = 3


def _sizes(texts):
    import numpy as np
    import pyarrow as pa
    counts = [Words(raw, offsets).counts() for _, _, raw, offsets in slices(texts)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def source_targets(sizes: DataFrame, budget_share: float = 1.0) -> DataFrame:
    """Targets in words from ``(source, size)`` totals: ``source, source_size, target,
    source_start`` (words of all sources before it) and the overall ``budget``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    ``budget_share`` of all words. No target exceeds ``PASSES`` times its source's size:
    the level at which the others are filled solves for the excess in one step. The table
    has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    filling = Window.orderBy("_full", F.col("source").asc_nulls_last())
    weighed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_weight", (F.row_number().over(order) - 1) % 3 + 1)
               .withColumn("source_start", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
               .withColumn("budget", F.sum("source_size").over(everything) * F.lit(budget_share))
               .withColumn("_cap", PASSES * F.col("source_size").cast("double"))
               .withColumn("_full", F.col("_cap") / F.col("_weight")))
    capped = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("_level", (F.col("budget") - capped) / waiting)
    level = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything)
    return levels.select("source", "source_size", "source_start", "budget",
                         F.least("_cap", F.coalesce(level * F.col("_weight"), F.col("_cap"))).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 17, budget_share: float = 1.0) -> DataFrame:
    """The mix of ``docs`` (``doc_id, text, source``): per document ``doc_id, source, size,
    source_size, target, copies`` and ``taken``, the words it gives to the mix.

    Size is the number of words between ASCII white space, 0 for null. Whole documents are
    taken, up to ``PASSES`` times each, so a source misses its target by about a document.
    Rows that share id and source count as one document of their total size. The shuffle
    depends on ``seed`` and the id alone, so reruns agree.
    """
    size = F.arrow_udf(_sizes, "long")
    sizes = materialize(docs.select("doc_id", "source", size(F.col("text").cast("string")).alias("size"))
                        .groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = source_targets(sizes, budget_share)
    order = [F.col("source").asc_nulls_last(), F.col("_at"), F.col("doc_id")]
    queued = running_total(sizes.withColumn("_at", F.xxhash64(F.lit(seed), "doc_id")), order, "size", "_before")
    queued = queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    passes = F.greatest(F.lit(1), F.least(F.lit(PASSES), F.ceil(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))) + 1))
    copies = queued.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.coalesce(passes, F.lit(1)).cast("int") - 1)))
    sent = F.col("_pass") * F.col("source_size") + F.col("_before") - F.col("source_start") + F.col("size")
    finished = copies.withColumn("_finish", F.coalesce(F.try_divide(sent, F.col("target")), F.lit(0.0))).drop("_source", "_before")
    mixed = running_total(finished, [F.col("_finish"), F.col("source").asc_nulls_last(), F.col("_pass"), F.col("_at"),
                                     F.col("doc_id")], "size", "_position")
    taken = F.col("_position") + F.col("size") <= F.col("budget")
    return (mixed.groupBy("doc_id", "source", "size", "source_size", "target")
            .agg(F.sum(F.when(taken, 1).otherwise(0)).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


@keeps_columns("doc_id", "text", "source")
def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    taken = (mix_sources(docs, **settings).where("copies > 0")
             .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return (docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*docs.columns))
