"""Embeddings that lie close together, by dual traversal of cover trees.

Unit vectors are grouped around centres in nested levels whose radii halve. Two groups can
only hold a close pair if their centres are no further apart than both radii and the
threshold together, so whole pairs of groups are skipped and the rest is compared exactly.
The upper level is shared out over Spark tasks; the levels below it live inside each task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.tables import components
from pricebars.session import materialize

LEAF = 256


class CoverTree:
    """Nested groups of unit vectors. Nodes have a ``centre``, the ``radius`` that covers
    their vectors, their ``rows`` and, unless they are leaves, ``children``."""

    def __init__(self, x: np.ndarray, rows: np.ndarray, reach: float = 2.0):
        self.rows, self.centre = rows, x[rows[0]]
        away = _distance(x[rows] @ self.centre)
        self.radius, self.children = float(away.max()), []
        if len(rows) <= LEAF or self.radius < 0.02:
            return
        while reach / 2 >= self.radius:
            reach /= 2
        left, parts = rows, []
        while len(left):
            near = _distance(x[left] @ x[left[0]]) <= reach / 2
            near[0] = True
            parts.append(left[near])
            left = left[~near]
            if len(parts) * 8 > len(rows):  # too scattered for smaller groups to save anything
                return
        self.children = [CoverTree(x, part, reach / 2) for part in parts]


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


def close_pairs(x: np.ndarray, a: CoverTree, b: CoverTree, cosine: float):
    """Yield ``(rows, rows, linked)`` blocks that hold every pair of a vector below ``a`` with
    one below ``b`` whose cosine is at least ``cosine``."""
    far, todo = math.sqrt(2 - 2 * cosine) + 1e-9, [(a, b)]
    while todo:
        a, b = todo.pop()
        if _distance(a.centre @ b.centre) > a.radius + b.radius + far:
            continue
        if a.children and (not b.children or a.radius >= b.radius):
            todo += [(child, b) for child in a.children]
        elif b.children:
            todo += [(a, child) for child in b.children]
        else:
            for i in range(0, len(a.rows), 1024):
                rows = a.rows[i:i + 1024]
                linked = x[rows] @ x[b.rows].T >= cosine
                if linked.any():
                    yield rows, b.rows, linked


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links between the two blocks of a task: for each vector that has any, their number and
    the smallest id of those that this task connects it with."""
    ids, block = table["vec_id"].to_numpy(), table["block"].to_numpy()
    order = np.lexsort((ids, block))
    ids, block = ids[order], block[order]
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(ids), -1)[order]
    x /= np.sqrt((x * x).sum(1))[:, None]
    first = np.flatnonzero(block == block[0])
    second = np.flatnonzero(block != block[0])
    alone = table["low"][0].as_py() == table["high"][0].as_py()
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if alone or len(second):
        a = CoverTree(x, first)
        for left, right, linked in close_pairs(x, a, a if alone else CoverTree(x, second), cosine):
            links[left] += linked.sum(1) - (linked & (left[:, None] == right)).sum(1)
            if not alone:
                links[right] += linked.sum(0)
            for i in np.flatnonzero(linked.any(1)):
                joined = np.unique(group[np.append(right[linked[i]], left[i])])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
    some = links > 0
    low = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(low, group, ids)
    return pa.table({"vec_id": ids[some], "n": links[some], "near": low[group[some]]})


def close_vectors(vectors: DataFrame, cosine: float = 0.95, block: int = 4096) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id, embedding``) whose cosine is at least ``cosine``, in
    double precision.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is its own). Vectors that are
    null, zero or hold a null or non-finite component have no links, nor do vectors of
    different length link; a row without an id has no component and is kept. Rows that share
    an id count as separate vectors, and their links as one vector's.

    Vectors are dealt to the nearest of a few centres and large groups are split, so that no
    task holds more than about two times ``block`` vectors. Groups too far apart never meet.
    Without such structure, every pair of blocks has to be compared.
    """
    e = F.col("embedding").cast("array<double>")
    norm = F.aggregate(e, F.lit(0.0), lambda s, v: s + v * v)
    usable = F.exists(e, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("embedding"))
    fit = materialize(ids.where("vec_id is not null and embedding is not null").where(~usable & (norm > 0))
                      .withColumn("size", F.size("embedding")), "vectors")
    n = fit.count()
    wanted = math.ceil(n / block)
    drawn = fit.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(wanted, 1024)).collect()
    centres = [(r.size, np.array(r.embedding) / np.linalg.norm(r.embedding)) for r in drawn]

    def nearest(embeddings: pa.Array) -> pa.Array:
        found, away = [], []
        for values in embeddings.to_pylist():
            v = np.array(values)
            d = [(float(_distance(v @ c / np.linalg.norm(v))), k) for k, (size, c) in enumerate(centres) if size == len(v)]
            best = min(d, default=(2.0, -len(v)))
            found.append(best[1])
            away.append(best[0])
        return pa.StructArray.from_arrays([pa.array(found, pa.int64()), pa.array(away, pa.float64())], ["centre", "away"])

    dealt = fit.withColumn("_near", F.arrow_udf(nearest, "centre long, away double")("embedding")).select("*", "_near.*")
    groups = dealt.groupBy("centre", "size").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect()
    pairs, reach = [], math.sqrt(2 - 2 * cosine) + 1e-9
    parts = [(g.centre, g.size, g.radius, p, math.ceil(g.n / block)) for g in groups for p in range(math.ceil(g.n / block))]
    for i, (c, size, radius, p, of) in enumerate(parts):
        for j, (d, other, also, q, _) in enumerate(parts):
            apart = float(_distance(centres[c][1] @ centres[d][1])) if size == other and min(c, d) >= 0 else 0.0
            if size == other and apart <= radius + also + reach:
                pairs.append((c, size, p, of, i, min(i, j), max(i, j)))
    spark = vectors.sparkSession
    tasks = spark.createDataFrame(pairs, "_centre long, _size int, _part int, _parts int, block int, low int, high int")
    part = F.pmod(F.xxhash64("vec_id"), F.col("_parts"))
    met = (dealt.join(tasks, (F.col("centre") == F.col("_centre")) & (F.col("size") == F.col("_size")))
           .where(part == F.col("_part")).select("vec_id", "embedding", "block", "low", "high"))
    found = materialize(met.groupBy("low", "high").applyInArrow(lambda t: _compare(t, cosine), "vec_id long, n long, near long"),
                        "close")
    linked = found.groupBy("vec_id").agg(F.sum("n").alias("n")).select(F.col("vec_id").alias("_id"), "n")
    grouped = components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")), "close")
    rows = (ids.select("vec_id").join(linked, F.col("vec_id") == F.col("_id"), "left")
            .join(grouped, F.col("vec_id") == F.col("id"), "left"))
    return (rows.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def close_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return close_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
