"""The prefix trie of conversations: what conversations that begin alike share.

Conversations are sorted by their turns and cut into ranges, one for each task. A task puts turn
ids into padded matrices, sorts their rows, and marks in which column each row starts to differ
from the row before. There new nodes start; every value of a node is a sum or a minimum over the
run of rows below it. Only the nodes on the path of a range's first and last row can go on in
other ranges. Their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm.piece_index import runs
from pricebars.llm.words import mix, powers
from pricebars.session import materialize

#: Columns of one matrix. Longer conversations go on in further matrices, without the others.
PANEL = 64

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends string, key long, parent_key long, open boolean, shard int, first array<long>, first_chars array<long>, last array<long>")
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as ``id``, a hash of role and text, and
    ``chars``, the code points of its text.

    Turns are ordered by ``turn``, null first; those with the same number by their hash. Null
    roles and texts count as empty, rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("id"), F.char_length(text).cast("long").alias("chars"))
    lists = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("t"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")))
    return lists.select("conv_id", F.transform("t", lambda t: F.struct(t.id.alias("id"), t.chars.alias("chars"))).alias("turns"))


def _panels(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Padded matrices of the turns of rows: which rows, their ids, and whether there is a turn."""
    for start in range(0, int(size.max(initial=0)), PANEL):
        rows = np.flatnonzero(size > start)
        column = start + np.arange(min(PANEL, int(size.max()) - start))
        there = column < size[rows, None]
        yield rows, np.where(there, ids[np.where(there, first[rows, None] + column, 0)], 0), there


def sort_rows(ids: np.ndarray, first: np.ndarray, size: np.ndarray, last_key: np.ndarray) -> np.ndarray:
    """The order of rows by their turns, shorter ones first, then by ``last_key``."""
    order = np.argsort(last_key, kind="stable")
    for rows, matrix, there in reversed(list(_panels(ids, first, size))):
        place = np.full(len(size), -1)
        place[rows] = np.arange(len(rows))
        here = place[order]
        row = here[here >= 0]  # rows that have ended stay in front
        keys = [k for c in range(matrix.shape[1] - 1, -1, -1) for k in (matrix[row, c], there[row, c])]
        order = np.concatenate([order[here < 0], order[here >= 0][np.lexsort(keys)]])
    return order


def shared_turns(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many turns each row has in common with the row before it."""
    shared, changed = np.zeros(len(size), np.int64), np.zeros(len(size), bool)
    changed[:1] = True
    for rows, matrix, there in _panels(ids, first, size):
        differs = np.ones(matrix.shape, bool)
        neighbours = np.flatnonzero(np.diff(rows) == 1) + 1
        differs[neighbours] = (matrix[neighbours] != matrix[neighbours - 1]) | ~there[neighbours - 1]
        differs[:, 0] |= changed[rows]
        differs = np.logical_or.accumulate(differs | ~there, axis=1)
        shared[rows] += (~differs).sum(1)
        changed[rows] = differs[:, -1]
    return shared


def _prefix_keys(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the turns up to each one, those of a row following a 0 for the root."""
    cell_first = first + np.arange(len(first))
    cells = np.zeros(len(ids) + len(first), np.uint64)
    depth = np.arange(len(cells)) - np.repeat(cell_first, size + 1)
    cells[depth > 0] = ids.astype(np.uint64) * powers(int(size.max(initial=0)) + 1)[depth[depth > 0]]
    sums = np.cumsum(cells)
    return mix(sums - np.repeat(sums[cell_first], size + 1)).view(np.int64)


def range_nodes(conv_id: np.ndarray, size: np.ndarray, ids: np.ndarray, chars: np.ndarray, shard: int) -> pa.RecordBatch:
    """The nodes of one range of conversations. Those on the path of its first or last row are
    ``open``, with the values of this range alone, and the root carries these rows."""
    first = np.cumsum(size) - size
    order = sort_rows(ids, first, size, conv_id)
    ids, chars = runs(ids, first[order], size[order]), runs(chars, first[order], size[order])
    conv_id, size = conv_id[order], size[order]
    first, n = np.cumsum(size) - size, len(size)
    shared = shared_turns(ids, first, size)
    key = _prefix_keys(ids, first, size)

    # A cell for each row and node that it lies below, the root included.
    row = np.repeat(np.arange(n), size + 1)
    at = first + np.arange(n)
    depth = np.arange(len(row)) - at[row]
    starts = depth > shared[row]
    starts[0] = True
    length = np.zeros(len(row), np.int64)
    length[depth > 0] = chars
    below = np.cumsum((np.where(starts, 0, length))[::-1])[::-1]
    saved = below - np.append(below[at[1:]], 0)[row]
    opens = np.append(starts[1:] & (depth[1:] > 0), False)  # the row's next turn starts a child
    ends = depth == size[row]
    # A node has no children if nothing follows its last row below it.
    childless = np.append(shared[1:] < size[:-1], True)[row]

    by_depth = np.lexsort((row, depth))
    new = np.flatnonzero(starts[by_depth])
    node = np.empty(len(row), np.int64)
    node[by_depth] = np.cumsum(starts[by_depth]) - 1
    total = lambda values: np.add.reduceat(values[by_depth].astype(np.int64), new)
    start = by_depth[new]
    least = np.minimum.reduceat(conv_id[row][by_depth], new)
    unfinished = np.zeros(len(new), bool)
    unfinished[node[:size[0] + 1]] = unfinished[node[at[-1]:]] = True
    parent = np.where(depth[start] > 0, node[start - 1], -1)
    known = (parent >= 0) & ~unfinished[parent]

    listed, texts = total(ends), np.full(len(new), "", object)
    ended = np.flatnonzero(ends & (starts | (np.append(0, size)[row] != size[row]) | (shared[row] != size[row])))
    for i, r in zip(node[ended].tolist(), row[ended].tolist()):
        texts[i] = ",".join(map(str, conv_id[r:r + listed[i]].tolist()))
    for i in np.flatnonzero(~unfinished):
        texts[i] = hashlib.sha256(texts[i].encode()).hexdigest()

    edge = lambda values: pa.array([values.tolist()] + [None] * (len(new) - 1), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([
        pa.array(least), pa.array(depth[start]), pa.array(least[parent], mask=~known), pa.array(total(np.ones(len(row)))),
        pa.array(total(opens)), pa.array(total(childless)), pa.array(total(saved)),
        pa.array(texts, pa.string()), pa.array(key[start]), pa.array(key[start - 1], mask=known | (parent < 0)),
        pa.array(unfinished), pa.array(np.full(len(new), shard, np.int32)), edge(ids[:size[0]]), edge(chars[:size[0]]),
        edge(ids[first[-1]:])], [f.split()[0] for f in _NODES.split(", ")])


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ranges counted twice: each took its first row for a new path and its last row for the
    end of one. A batch has the first row of ranges and the last row of the range before."""
    for batch in batches:
        found = [[np.zeros(0, np.int64)] * 6]
        for first, chars, last in zip(*(batch[c].to_pylist() for c in ("first", "first_chars", "before"))):
            shared = int(shared_turns(np.array(last + first, np.int64), np.array([0, len(last)]), np.array([len(last), len(first)]))[1])
            depth = np.arange(shared + 1)
            saved = np.cumsum(np.append(0, chars[:shared])[::-1])[::-1]
            found.append([depth, _prefix_keys(np.array(first, np.int64), np.zeros(1, np.int64), np.array([len(first)]))[:shared + 1],
                          depth * 0, -(depth < shared).astype(np.int64), depth * 0 - (shared == len(last)), saved])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["depth", "key", *_SUMS])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of lists that come in parts, sorted by node and range, without holding a whole one."""
    node, digest = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["depth", "key", "ends_sha256"])

    for batch in batches:
        for depth, key, part in zip(*(batch[c].to_pylist() for c in ("depth", "key", "ends"))):
            if (depth, key) == node:
                digest.update(b"," + part.encode())
                continue
            if node:
                yield done()
            node, digest = (depth, key), hashlib.sha256(part.encode())
    if node:
        yield done()


def prefix_trie(lists: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations, from ``conv_id`` and ``turns`` as ``turn_lists``
    gives them. A node stands for the conversations that begin with the same turns, the root for
    all; a table without conversations has none.

    Returns ``conv_id`` (the smallest below the node), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here on),
    ``saved_tokens`` (code points of turns from this one on that needn't be stored again) and
    ``ends_sha256`` (of the ids, in order, of conversations without further turns). Turns count as
    equal when their 64-bit hashes are. Other columns are ignored; null turns count as none.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<id:long,chars:long>>"))
    paths = lists.select("conv_id", turns.id.alias("ids"), turns.chars.alias("chars"))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
        if table is not None:
            ids, chars = (table[c].combine_chunks() for c in ("ids", "chars"))
            found = range_nodes(table["conv_id"].to_numpy(), ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
                                ids.flatten().to_numpy(), chars.flatten().to_numpy(), TaskContext.get().partitionId())
            yield from (found.slice(i, 10_000) for i in range(0, len(found), 10_000))

    parts = materialize(paths.repartitionByRange("ids", "conv_id").mapInArrow(nodes, _NODES), "trie")
    before = F.lag("last").over(Window.orderBy("shard"))
    edges = parts.where("first is not null").select("first", "first_chars", before.alias("before")).where("before is not null")
    twice = edges.mapInArrow(_corrections, "depth long, key long, " + ", ".join(f"{c} long" for c in _SUMS))
    some = parts.where("open")
    added = (some.select("depth", "key", *_SUMS, "conv_id", "parent_key")
             .unionByName(twice, allowMissingColumns=True).groupBy("depth", "key")
             .agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in _SUMS]))
    lists_of = (some.where("ends <> ''").select("depth", "key", "shard", "ends").repartition("depth", "key")
                .sortWithinPartitions("depth", "key", "shard").mapInArrow(_hash_lists, "depth long, key long, ends_sha256 string"))
    joined = materialize(added.join(lists_of, ["depth", "key"], "left")
                         .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))), "trie-paths")
    # The paths of two rows for each range, so small enough to send.
    parents = F.broadcast(joined.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"),
                                        F.col("conv_id").alias("_parent")))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    whole = (parts.where("not open").withColumnRenamed("ends", "ends_sha256")
             .unionByName(joined, allowMissingColumns=True).join(parents, ["depth", "parent_key"], "left"))
    return whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(*columns)
