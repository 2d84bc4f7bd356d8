"""Token ids of whole corpora in packed binary files.

``write_token_ids`` encodes documents in ascending order of their ids and writes them as
Simple-8b words; ``read_token_ids`` reads them back. The files are Parquet, with the
packed words in binary columns: Spark commits them task by task on any store, so a lost
executor leaves no half-written file, and a reader fetches only the columns it needs.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.llm.piece_index import ONE_WORD, PieceIndex
from pricebars.llm.pieces import SPELLED
from pricebars.llm.simple8b import BLOCK, pack, unpack
from pricebars.session import new_work_dir

FILE_SCHEMA = ("doc_id long, shard int, shard_start long, n_tokens long, words binary, aside binary, "
               "block_words binary")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def _index(tokenizer_json: str) -> PieceIndex:
    """Remembered pieces for all tasks that a worker runs; new ones go to the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merge = tokenizer.model.tokenize

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A piece that is one word needs no further split, which costs more than its merges.
        spelled = lambda p: p.replace(" ", "\u0120") if p.isascii() else p.encode().decode("latin-1").translate(SPELLED)
        ids = [[t.id for t in merge(spelled(p))] if ONE_WORD(p) else None for p in pieces]
        others = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(others, tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
            ids[i] = found.ids
        n = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, n.sum()), n

    return PieceIndex(encode, tuple(t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), most=2_000_000)


def write_token_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``; other columns are ignored) to a new
    folder ``path``, in ascending ``doc_id`` order, null first.

    Every document ends with ``end_id``; a null or empty text has that id alone. Repeated
    rows are written as often as they occur. Each row holds a document's words, the values
    kept aside, and the first word of each block of 1,024 ids. The tokenizer's file is sent
    to the executors, which need no copy of it.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, shard, start = _index(tokenizer.value), TaskContext.get().partitionId(), 0
        for whole in batches:
            row = 0
            for ids, n in index.encoded(whole["text"]):
                batch, row = whole.slice(row, len(n)), row + len(n)
                ids, n = np.insert(ids, np.cumsum(n), np.uint32(end_id)), n + 1
                first = np.cumsum(n) - n
                blocks = -(-n // BLOCK)
                block_first = np.cumsum(blocks) - blocks
                within = np.arange(blocks.sum()) - np.repeat(block_first, blocks)
                words, word_first, aside = pack(ids, np.repeat(first, blocks) + within * BLOCK)
                doc_words = np.append(word_first[block_first], len(words))
                kept = np.append(0, np.cumsum((words >> np.uint64(60)) == 0))[doc_words]
                offsets = (word_first - np.repeat(doc_words[:-1], blocks)).astype("<u4")
                cut = lambda values, at: [values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], pa.array(np.full(len(n), shard, np.int32)), pa.array(start + first),
                    pa.array(n), pa.array(cut(words.astype("<u8"), doc_words), pa.binary()),
                    pa.array(cut(aside.astype("<u8"), kept), pa.binary()),
                    pa.array(cut(offsets, np.append(block_first, len(offsets))), pa.binary())],
                    ["doc_id", "shard", "shard_start", "n_tokens", "words", "aside", "block_words"])
                start += int(n.sum())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_ids(words: bytes, aside: bytes) -> np.ndarray:
    """A document's ids from its packed columns."""
    return unpack(np.frombuffer(words, "<u8"), np.frombuffer(aside, "<u8")).astype("<u4")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files under ``path``. A row per document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (checksum of its ids as
    little-endian 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [read_ids(w, a) for w, a in zip(batch["words"].to_pylist(), batch["aside"].to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["shard"], batch["shard_start"], pa.array([len(x) for x in ids], pa.int64()),
                pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rows = files.drop("n_tokens", "block_words").mapInArrow(
        decode, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    return (rows.join(F.broadcast(starts), "shard")  # one row per file
            .select("doc_id", (F.col("shard_start") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to packed files and read the result back from them."""
    path = new_work_dir(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file())
    return read_token_ids(spark, path)
