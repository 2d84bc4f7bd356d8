"""Hard negatives: vectors of another label that score nearly as high as a positive.

Scores are exact inner products of whole-number vectors, computed by the method of Four
Russians. For every eight components of an anchor, a table holds the sums of all 256 subsets.
The bits of a candidate's components are packed plane by plane, so each byte of a plane picks
one entry, and a score is a chain of lookups, shifts and additions over the planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.session import materialize, new_work_dir

#: Anchors that are sent to the executors at once, and that share a set of tables.
BLOCK, TABLES = 4096, 256
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max  # of scores


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, x`` of rows that can take part, ``x`` being the floor of each component
    times ``scale``."""
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * F.lit(float(scale))))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.alias("x")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components: missing ones are 0, further ones left out."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out, some = np.zeros((len(size), width), np.int64), place < width
    out[row[some], place[some]] = column.flatten().to_numpy(zero_copy_only=False)[some]
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of each eight components: one table of 256 rows for each eight, one
    column for each anchor."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for j in range(8):
        sums[:, 1 << j:2 << j] = sums[:, :1 << j] + groups[:, j, None]
    return sums if np.abs(anchors).sum(1).max(initial=0) >= 2**31 else sums.astype(np.int32)


def bit_planes(x: np.ndarray) -> np.ndarray:
    """The bits of components in two's complement, highest first, eight components to a byte."""
    most = int(max(x.max(initial=0), -(x.min(initial=0) + 1)))
    return np.stack([np.packbits((x >> k & 1).astype(np.uint8), axis=1, bitorder="little")
                     for k in range(min(most.bit_length(), 63), -1, -1)])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of candidates, by row, with anchors, by column."""
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for i, plane in enumerate(planes):
        part = reduce(np.add, (table[plane[:, g]] for g, table in enumerate(sums)))
        total <<= 1
        total += part if i else -part  # the highest bit counts negative
    return total


class _Best:
    """The best ``most`` candidates so far of each search."""

    def __init__(self, searches: int, most: int):
        self.most, self.worst = most, np.full(searches, _LEAST)
        self.search = self.score = self.found = np.zeros(0, np.int64)

    def add(self, search: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        search, score, found = (np.append(*x) for x in ((self.search, search), (self.score, score), (self.found, found)))
        order = np.lexsort((found, -score, search))
        search, score, found = search[order], score[order], found[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        self.worst[search[place == self.most - 1]] = score[place == self.most - 1]
        self.search, self.score, self.found = (x[place < self.most] for x in (search, score, found))


def _search(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, most: int, same_label: bool,
            path: str) -> DataFrame:
    """The ``most`` best rows of each search: ``search, score, found, rank``.

    ``low`` and ``high`` bound the scores, with a column for each anchor and a row for each of its
    searches. A search's number is its place in them, row by row.
    """
    size = anchors["x"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    width = -(-int(size.max(initial=1)) // 8) * 8
    sent = rows.sparkSession.sparkContext.broadcast(
        (anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["x"].combine_chunks(), width), low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, x, low, high = sent.value
        parts = [slice(a, a + TABLES) for a in range(0, len(ids), TABLES)]
        tables, best = [subset_sums(x[p]) for p in parts], [_Best(low.size, most) for _ in parts]
        for batch in (whole.slice(i, 2048) for whole in batches for i in range(0, len(whole), 2048)):
            planes, found, label = bit_planes(_matrix(batch["x"], x.shape[1])), batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            for part, sums, wanted in zip(parts, tables, best):
                score = scores(planes, sums)
                allowed = ((label[:, None] == labels[part]) == same_label) & (found[:, None] != ids[part])
                for s in range(len(low)):
                    least = np.maximum(low[s, part], wanted.worst.reshape(low.shape)[s, part])
                    row, at = np.nonzero((score >= least) & (score <= high[s, part]) & allowed)
                    if len(row):
                        wanted.add(s * len(ids) + part.start + at, score[row, at], found[row])
        for wanted in best:
            yield pa.RecordBatch.from_arrays([pa.array(wanted.search), pa.array(wanted.score), pa.array(wanted.found)],
                                             ["search", "score", "found"])

    rows.mapInArrow(search, "search long, score long, found long").write.parquet(path)
    sent.destroy()
    order = Window.partitionBy("search").orderBy(F.desc("score"), "found")
    return (rows.sparkSession.read.parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, nearest: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives``
    best rows of other labels that score from ``nearest`` percent to all of the positive's score.

    ``rows`` has ``vec_id``, a whole-number ``label`` and ``embedding``; other columns are ignored.
    Rows with a null among these, or with a null or non-finite component, take no part. Scores
    are inner products of the floors of components times ``scale``, exact below 2^55; a shorter
    vector counts as filled up with zeros. Ties go to the smaller id. Rows that repeat an id are
    candidates of their own, but never each other's; as anchors they count once.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Anchors
    meet all rows in blocks of ``BLOCK``, so executors hold a bounded number of them.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, scale)
    chosen = whole_vectors(rows.where(is_anchor), scale).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("v"))
    chosen = materialize(chosen.select("vec_id", "v.*"), "anchors")
    blocks = -(-chosen.count() // BLOCK)
    path = new_work_dir(spark, "hard-negatives")
    for b in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).orderBy("vec_id").toArrow()
        if not len(block):
            continue
        every = np.full((1, len(block)), _LEAST), np.full((1, len(block)), _MOST)
        best = _search(vectors, block, *every, positives, True, f"{path}/positives-{b}").toArrow()
        place = best["rank"].to_numpy() - 1, best["search"].to_numpy()
        low, high = np.full((positives, len(block)), _MOST), np.full((positives, len(block)), _LEAST)
        high[place] = best["score"].to_numpy()
        low[place] = -(-nearest * high[place] // 100)
        found = _search(vectors, block, low, high, negatives, False, f"{path}/negatives-{b}")
        of = spark.createDataFrame(pa.table({
            "search": place[0] * len(block) + place[1], "anchor_id": block["vec_id"].take(best["search"]),
            "positive_id": best["found"], "positive_score": best["score"]}))
        (found.join(F.broadcast(of), "search")  # at most ``positives`` rows for each anchor of the block
         .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{path}/found/block={b}"))
    if not blocks:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                         "negative_score long")
    return spark.read.parquet(f"{path}/found").drop("block")
