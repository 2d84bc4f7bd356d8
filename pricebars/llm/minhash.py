"""Near-duplicate documents by MinHash with tensored banding.

A plain banding scheme needs fresh minima for every table. Here two small collections of
partial keys are computed, and each table's key is one key of the first joined with one of
the second: m * m tables from 2 * m partial keys. Documents that meet in a table are only
candidates; links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.llm.tables import components, keeps_columns, possibly_in
from pricebars.llm.words import Words, mix, shingle_sets, slices
from pricebars.session import materialize

#: A comparison task gets about so many sets, and so many shingles in them, at most twice.
BLOCK_SETS, BLOCK_SHINGLES = 512, 400_000


def _signatures(shingle: int, tables: int, rows: int):
    rng = np.random.default_rng(99)
    factors = rng.integers(0, 2**31, 2 * tables * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, offsets in slices(batch["text"]):
                sets, at = shingle_sets(Words(raw, offsets), shingle)
                n = np.diff(at)
                some, begin = n > 0, at[:-1][n > 0]
                keys = np.zeros((len(n), 2 * tables), np.uint64)
                marks = np.zeros((len(n), 2), np.uint64)
                if len(sets):
                    short = (sets >> np.uint64(32)).astype(np.uint32)
                    for k in range(2 * tables):
                        key = np.full(len(begin), k, np.uint64)
                        for f in factors[k * rows:(k + 1) * rows]:
                            key = mix(key + np.minimum.reduceat(short * f, begin))
                        keys[some, k] = key
                    marks[some, 0] = np.add.reduceat(mix(sets), begin)
                    marks[some, 1] = np.add.reduceat(mix(sets ^ np.uint64(0x5DEECE66D)), begin)
                flat = pa.array(keys.astype(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(n), pa.array(marks[:, 0].astype(np.int64)),
                     pa.array(marks[:, 1].astype(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 2 * tables, dtype=np.int32), flat)],
                    ["doc_id", "n_shingles", "mark_a", "mark_b", "keys"])
    return sign


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join sets whose intersection is at least ``percent`` of their union: each set that has
    a link with the smallest id that its links lead to. Shared elements are counted through an
    inverted list, so unrelated sets cost nothing."""
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    by_element = np.argsort(element, kind="stable")
    holders, start = owner[by_element], np.append(0, np.cumsum(np.bincount(element)))
    group, first = np.arange(len(sets)), np.cumsum(size) - size
    for i in range(1, len(sets)):
        mine = element[first[i]:first[i] + size[i]]
        n = start[mine + 1] - start[mine]
        mine, n = mine[n > 1], n[n > 1]
        at = np.repeat(start[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(holders[at], minlength=len(sets))[:i]
        linked = np.flatnonzero((both > 0) & (100 * both >= percent * (size[:i] + size[i] - both)))
        if len(linked):
            joined = np.unique(np.append(group[linked], group[i]))
            group[np.isin(group, joined)] = joined[0]
    moved = group != np.arange(len(sets))
    return ids[moved], ids[group[moved]]


def _verified_links(docs: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all documents of each family that are similar enough.

    Small families share tasks. A family above the size of a block is dealt into random
    blocks, and every pair of blocks is a task of its own; only the links that join groups
    leave it.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, offsets in slices(batch["text"]):
                found, at = shingle_sets(Words(raw, offsets), shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(first, last - first) for c in ("doc_id", "component")]
                    + [pa.array(np.diff(at)), pa.array([found[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                    ["doc_id", "component", "n", "shingles"])

    possible = possibly_in(families.select("id"))
    members = materialize(docs.select("doc_id", "text").where(possible(F.col("doc_id"))).join(families, F.col("doc_id") == F.col("id"))
                          .select("doc_id", "component", "text")
                          .mapInArrow(sets, "doc_id long, component long, n long, shingles binary"), "sets")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("_sets"), F.sum("n").alias("_n"))
    bins = max(1, int((members.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES))
    blocks = F.ceil(F.greatest(F.col("_sets") / BLOCK_SETS, F.col("_n") / BLOCK_SHINGLES)).cast("int")
    # Written, so that its size is known and a small table doesn't make the join shuffle all sets.
    large = materialize(sizes.withColumn("_blocks", blocks).where("_blocks > 1")
                        .select(F.col("component").alias("_large"), "_blocks"), "large-families")
    dealt = members.join(large, F.col("component") == F.col("_large"), "left")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1))
    dealt = (dealt.withColumn("_own", own).withColumn("_other", other)
             .withColumn("_task", F.when(F.col("_large").isNull(), F.pmod(F.xxhash64("component"), F.lit(bins)))
                         .otherwise(F.col("component")))
             .withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other"))
             .withColumn("_low", F.when(F.col("_large").isNull(), -1).otherwise(F.col("_low"))))
    return (dealt.select("_task", "_low", "_high", "doc_id", "shingles").groupBy("_task", "_low", "_high")
            .applyInArrow(lambda rows: _compared(rows, percent), "a long, b long"))


def _compared(rows: pa.Table, percent: int) -> pa.Table:
    found = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    a, b = link_sets(rows["doc_id"].to_numpy(), found, percent)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, tables: int = 12, rows: int = 4) -> DataFrame:
    """Group documents (``doc_id, text``) whose shingle sets have at least ``percent`` of
    their union in common.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether that is its own). Words stand between ASCII white space,
    A-Z in lower case; a text of fewer than ``shingle`` words is one shingle, and one without
    words is linked with nothing. Rows that share an id count as linked; a row without an id
    has no component and is kept.

    A pair of similarity s becomes a candidate with probability (1 - (1 - s^rows)^tables)^2,
    0.996 at 0.8 and rising quickly above it. Families that candidates connect grow with the
    corpus unless ``rows`` does too: take 5 from some hundred million documents on.
    """
    signed = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                         .mapInArrow(_signatures(shingle, tables, rows), "doc_id long, n_shingles long, mark_a long, "
                                     "mark_b long, keys array<long>"), "signatures")
    same = ["n_shingles", "mark_a", "mark_b"]
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                          .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys")), "classes")
    half = lambda start: F.slice("keys", start, tables)
    keys = F.flatten(F.transform(half(1), lambda x, i: F.transform(half(tables + 1), lambda y, j: F.xxhash64(i, j, x, y))))
    entries = classes.select("first_id", F.explode(keys).alias("key"))
    meeting = entries.select(F.col("first_id").alias("a"), F.min("first_id").over(Window.partitionBy("key")).alias("b"))
    families = components(meeting.where("a <> b").distinct(), "families")
    links = components(_verified_links(docs, families, shingle, percent), "links")
    grouped = (classes.drop("keys").join(links, F.col("first_id") == F.col("id"), "left")
               .select(*[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "first_id").alias("component_id")))
    match = [F.col(c) == F.col(f"_{c}") for c in same]
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.drop("keys").join(grouped, match, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_families(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=2)


@keeps_columns("doc_id", "text")
def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id
    (null first, then by a hash of id and text).

    Rows are told apart by id and text together. Of rows that are equal in both, one stays;
    different texts under one id, or without an id, are judged each on its own.
    """
    doc_id = F.col("doc_id").cast("long")
    keyed = docs.withColumn("_row", F.xxhash64(doc_id, F.col("text").cast("string")))
    found = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), **settings)
    rows = keyed.groupBy("_row").agg(F.min(doc_id).alias("_id"), F.count(F.lit(1)).alias("_copies"))
    placed = materialize(found.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(rows, "_row"), "placed-rows")
    groups = materialize(placed.groupBy(F.col("component_id").alias("_group"))
                         .agg(F.min(F.struct("_id", "_row")).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"), "groups")
    dropped = (placed.join(groups, F.col("component_id") == F.col("_group")).where(F.col("_row") != F.col("_first._row"))
               .select(F.col("_row").alias("_dropped")))
    copied = placed.where("_copies > 1").select("_row")
    if not copied.isEmpty():
        # Only rows that may have copies are shuffled.
        several = possibly_in(copied)(F.col("_row"))
        keyed = keyed.where(~several).unionByName(keyed.where(several).dropDuplicates(["_row"]))
    return keyed.join(dropped, F.col("_row") == F.col("_dropped"), "left_anti").drop("_row")
