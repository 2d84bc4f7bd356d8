"""Remove long strings that a corpus repeats, byte for byte.

Every window of ``length`` bytes has a smallest half-length string (by hash), and equal
windows have the same one. So only places around such an anchor that occurs more than once
can start a repeated window: those are sent together, with the bytes around them, and all
windows there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.tables import keeps_columns, possibly_in
from pricebars.llm.words import byte_stretches, mix, slices
from pricebars.session import materialize

#: About how many anchors a comparison task gets.
TASK_ANCHORS = 8_000
_NONE = np.uint64(2**64 - 1)


def anchors(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all windows that lie in one text, and their hashes."""
    part = length // 2
    span = length - part + 1  # anchors that a window can have
    windows = len(raw) - length + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(raw) - part + 1)
    hashes = byte_stretches(raw).hash(at, at + part)
    bits = np.uint64(len(raw).bit_length())
    ranked = (hashes >> bits << bits) | at.astype(np.uint64)  # the first of equal strings wins
    padded = np.full(-(-len(ranked) // span) * span, _NONE)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    least = np.minimum(ahead[:windows], behind[span - 1:span - 1 + windows])
    inside = np.zeros(len(raw) + 1, np.int64)
    some = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[some], 1)
    np.add.at(inside, offsets[some + 1] - length + 1, -1)
    chosen = np.unique(least[np.cumsum(inside)[:windows] > 0] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return chosen, hashes[chosen]


def _places(raw: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of a slice with the bytes around each. Where anchor and surroundings are the
    same several times, all windows there repeat; only the first such place is ``sent`` on,
    marked ``twice``, to be compared with other slices."""
    at, hashes = anchors(raw, offsets, length)
    text = np.searchsorted(offsets, at, side="right") - 1
    begin, end = np.maximum(offsets[text], at - length // 2), np.minimum(offsets[text + 1], at + length)
    same = mix(byte_stretches(raw).hash(begin, end) ^ mix(hashes + (at - begin).astype(np.uint64)))
    _, first, of, n = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
    sent = np.zeros(len(at), bool)
    sent[first] = True
    return {"anchor": hashes.astype(np.int64), "text": text, "begin": begin, "end": end, "sent": sent, "twice": n[of] > 1}


def _repeated_windows(table: pa.Table, length: int) -> pa.Table:
    """Runs of window starts that occur at another place too, among anchors sent together."""
    anchor, row, start, twice = (table[c].to_numpy() for c in ("anchor", "row", "start", "twice"))
    _, row_code = np.unique(row, return_inverse=True)
    salt, salts = table["salt"].to_numpy(), table["salts"].to_numpy()
    found = {"of": [], "at": [], "key": []}
    column, done = table["around"].combine_chunks(), 0
    for first, last, raw, offsets in slices(column):
        n = np.maximum(0, np.diff(offsets) - length + 1)
        of = np.repeat(np.arange(first, last), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin = offsets[of - first] + at
        key = mix(byte_stretches(raw).hash(begin, begin + length) ^ anchor[of].astype(np.uint64))
        mine = key % salts[of].astype(np.uint64) == salt[of].astype(np.uint64)
        for name, values in (("of", of[mine]), ("at", start[of[mine]] + at[mine]), ("key", key[mine])):
            found[name].append(values)
        done = last
    of, at, key = (np.concatenate(found[c]) if done else np.zeros(0, np.int64) for c in ("of", "at", "key"))
    order = np.argsort(key, kind="stable")
    of, place, key = of[order], (row_code[of[order]] << 40) + at[order], key[order]
    if len(key):
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        several = np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)
        several |= np.maximum.reduceat(twice[of], first)
        keep = np.repeat(several, np.diff(np.append(first, len(key))))
        of, place = of[keep], place[keep]
    place, index = np.unique(place, return_index=True)
    of = of[index]
    begin = np.flatnonzero(np.append(True, np.diff(place) != 1)) if len(place) else place
    end = np.append(begin[1:], len(place)) - 1 if len(place) else place
    low = (1 << 40) - 1
    take = pa.array(of[begin])
    runs = pa.table({"doc_id": table["doc_id"].take(take), "text_hash": table["text_hash"].take(take),
                     "span": pa.array((place[begin] & low) << 31 | (place[end] - place[begin] + length))})
    known = table.filter(pc.greater(table["whole"], 0)).select(["doc_id", "text_hash", "whole"])
    return pa.concat_tables([runs, known.rename_columns(["doc_id", "text_hash", "span"]).cast(runs.schema)])


@keeps_columns("doc_id", "text")
def without_repeats(docs: DataFrame, length: int = 200, name: str = "cut") -> DataFrame:
    """Add column ``name`` to ``docs`` (``doc_id, text``): a struct of ``n_bytes``, the bytes
    ``kept`` and the ``removed`` runs (start and end of each).

    A byte is removed if a string of ``length`` bytes that covers it starts anywhere else too,
    in the same text or another. All copies go; strings are judged on the input. Null counts
    as empty. Rows are told apart even if they repeat an id or a text. Other columns are kept.

    Anchors that occur once are dropped by a bitmap of fixed size, and an anchor that occurs
    very often is split by the windows around it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    part = length // 2

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, offsets in slices(batch["text"]):
                found = _places(raw, offsets, length)
                sent = found["sent"]
                yield pa.RecordBatch.from_arrays([pa.array(found["anchor"][sent]), pa.array(found["twice"][sent])],
                                                 ["anchor", "twice"])

    repeated = materialize(texts.select("text").mapInArrow(list_anchors, "anchor long, twice boolean").groupBy("anchor")
                           .agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice"), "anchors")
    total = repeated.agg(F.sum("n")).first()[0] or 0
    possible = possibly_in(repeated.select("anchor"), 27)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 22
        for batch in batches:
            for first, last, raw, offsets in slices(batch["text"]):
                found, data = _places(raw, offsets, length), raw.tobytes()
                text, begin, end, sent = (found[c] for c in ("text", "begin", "end", "sent"))
                take = pa.array(text + first)
                near = [data[a:b] if s else None for a, b, s in zip(begin.tolist(), end.tolist(), sent.tolist())]
                whole = np.where(found["twice"] & (end - begin >= length), (begin - offsets[text]) << 31 | (end - begin), 0)
                some = pa.array(sent | (whole > 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["anchor"]), pa.array(row + first + text), batch["doc_id"].take(take),
                     batch["text_hash"].take(take), pa.array(begin - offsets[text]), pa.array(near, pa.binary()),
                     pa.array(found["twice"]), pa.array(whole)],
                    ["anchor", "row", "doc_id", "text_hash", "start", "around", "twice", "whole"]).filter(some)
            row += len(batch)

    places = (texts.withColumn("text_hash", F.xxhash64("text"))
              .mapInArrow(around, "anchor long, row long, doc_id long, text_hash long, start long, around binary, "
                          "twice boolean, whole long"))
    # Written, so that its size is known and a small table doesn't make the join shuffle all places.
    often = materialize(repeated.where(F.col("n") > TASK_ANCHORS)
                        .select(F.col("anchor").alias("_often"), F.ceil(F.col("n") / TASK_ANCHORS).alias("_salts")), "frequent-anchors")
    tasks = max(1, total // TASK_ANCHORS)
    sent = places.where((F.col("whole") > 0) | possible(F.col("anchor")))
    alone = F.col("around").isNull()  # only reports its own bytes
    dealt = (sent.join(often, (F.col("anchor") == F.col("_often")) & ~alone, "left")
             .withColumn("salts", F.coalesce("_salts", F.lit(1)))
             .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)))
             .withColumn("task", F.pmod(F.when(alone, F.xxhash64("row", "start")).otherwise(F.xxhash64("anchor", "salt")), F.lit(tasks))).drop("_often", "_salts"))
    spans = materialize(dealt.groupBy("task").applyInArrow(lambda t: _repeated_windows(t.drop_columns(["task"]), length),
                                                           "doc_id long, text_hash long, span long"), "spans")
    by_text = (spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
               .agg(F.collect_set("span").alias("_spans")))
    keyed = docs.withColumn("_key", F.xxhash64(F.col("text").cast("string")))
    touched = possibly_in(by_text.select("_hash"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_hash"))
    none = F.lit(None).cast("array<long>")
    cut = F.arrow_udf(_cut, "n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
    joined = (keyed.where(touched(F.col("_key"))).join(by_text, same, "left").drop("_id", "_hash")
              .unionByName(keyed.where(~touched(F.col("_key"))).withColumn("_spans", none)))
    return joined.withColumn(name, cut(F.col("text").cast("string"), F.col("_spans"))).drop("_key", "_spans")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cut the union of ``spans`` (start * 2^31 + length) out of each text."""
    sizes, kept, removed = [], [], []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        text, runs, rest, at = text or b"", [], [], 0
        for span in sorted(found or []):
            start, end = span >> 31, (span >> 31) + (span & 0x7FFFFFFF)
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        for run in runs:
            rest.append(text[at:run["start"]])
            at = run["end"]
        sizes.append(len(text))
        kept.append(b"".join([*rest, text[at:]]))
        removed.append(runs)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                      ["n_bytes", "kept", "removed"])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere and a digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("cut.removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return without_repeats(docs).select("doc_id", "cut.n_bytes", removed.alias("n_removed"),
                                        F.size("cut.removed").cast("long").alias("n_spans"),
                                        F.sha2("cut.kept", 256).alias("kept_sha256"))
