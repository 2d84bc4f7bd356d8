"""Byte-pair encoding and decoding of whole texts.

A short word is an array of parts with the rank of the merge at each bound between two of
them. The lowest rank is merged by deleting its bound, which leaves two neighbouring ranks
to look up again, until no bound has a rank. Words with equally many parts go through each
step together, one row of a matrix each. Long words take their merges from a heap, whose
cost doesn't grow with the square of their length.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.piece_index import ONE_WORD, HashIndex, PieceIndex, runs
from pricebars.llm.token_files import tokenizer_file
from pricebars.llm.words import slices

#: Bytes of a word from which on merges come from a heap.
LONG = 256
_NO_RANK = np.iinfo(np.int64).max


def spelled_bytes() -> dict[str, int]:
    """How byte-level vocabularies spell bytes: printable characters stand for themselves,
    the others for characters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def word_pattern() -> str:
    """The split of byte-level vocabularies into contractions, letters, digits, other
    characters and white space. Letters and digits are those that the installed tokenizers
    library knows, as newer Unicode versions have more."""
    from tokenizers import pre_tokenizers
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    newer = []
    for kind, like in (("L", "a"), ("N", "1")):
        known = regex.findall(rf"\p{{{kind}}}", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
        # With a character of its kind before it, each one known stays in one word.
        bounds = {a for _, (a, _) in split("".join(f" {like}{c}" for c in known))}
        newer += [ord(c) for i, c in enumerate(known) if 3 * i + 2 in bounds]
    newer = np.sort(np.array(newer, np.int64))
    ranges = np.split(newer, np.flatnonzero(np.diff(newer) != 1) + 1) if len(newer) else []
    newer = "".join(f"\\U{r[0]:08X}-\\U{r[-1]:08X}" for r in ranges)
    less = f"--[{newer}]" if newer else ""
    return (rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}{less}]+| ?[\p{{N}}{less}]+"
            rf"| ?[^\s[\p{{L}}\p{{N}}{less}]]+|\s+(?!\S)|\s+")


class BytePairs:
    """A byte-level vocabulary with its merges, from a tokenizer file of the tokenizers library."""

    def __init__(self, tokenizer_json: str, pattern: str):
        file = json.loads(tokenizer_json)
        model, spelled = file["model"], spelled_bytes()
        split = file["pre_tokenizer"] or {}
        if model["type"] != "BPE" or file["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        self.words = regex.compile(pattern)
        vocab = model["vocab"]
        self.apart = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*vocab.values(), *self.apart.values()]) + 1
        texts = [b""] * size
        for word, i in vocab.items():
            texts[i] = bytes(spelled.get(c, 63) for c in word) if all(c in spelled for c in word) else word.encode()
        for word, i in self.apart.items():
            texts[i] = word.encode()
        self.text_size = np.fromiter(map(len, texts), np.int64)
        self.text_first = np.cumsum(self.text_size) - self.text_size
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in spelled.items():
            self.byte_ids[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.joined = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.pairs = HashIndex()
        self.pairs.add(self._key(np.array([vocab[a] for a, _ in pairs]), np.array([vocab[b] for _, b in pairs])),
                       np.arange(len(pairs)))

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.pairs.find(self._key(left.ravel(), right.ravel())).reshape(left.shape)
        return np.where(found < 0, _NO_RANK, found)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word, concatenated, and how many it has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        first, data = np.cumsum(size) - size, self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        done = [(np.array([w]), self._merge_long(data[first[w]:first[w] + size[w]])[None])
                for w in np.flatnonzero(size > LONG)]
        word, parts = np.zeros(0, np.int64), np.zeros((0, 0), np.int64)
        ranks = parts
        for k in range(int(size[size <= LONG].max(initial=0)), 0, -1):
            # Rows have k parts here: words merged down to as many, and those that start with them.
            fresh = np.flatnonzero(size == k)
            if len(fresh):
                start = data[first[fresh][:, None] + np.arange(k)]
                parts = np.concatenate([parts.reshape(len(word), k), start])
                ranks = np.concatenate([ranks.reshape(len(word), k - 1), self._ranks(start[:, :-1], start[:, 1:])])
                word = np.append(word, fresh)
            if not len(word):
                continue
            row = np.arange(len(word))
            at = ranks.argmin(1) if k > 1 else row * 0
            best = ranks[row, at] if k > 1 else np.full(len(word), _NO_RANK)
            going = best != _NO_RANK
            if not going.all():
                done.append((word[~going], parts[~going]))
                word, parts, ranks, at, best = word[going], parts[going], ranks[going], at[going], best[going]
                row = row[:len(word)]
            if not len(word):
                parts = ranks = np.zeros((0, 0), np.int64)
                continue
            parts[row, at] = self.joined[best]
            column = np.arange(k)
            parts = parts[column != at[:, None] + 1].reshape(len(word), k - 1)
            ranks = ranks[column[:-1] != at[:, None]].reshape(len(word), k - 2)
            for bound, some in ((at - 1, at > 0), (at, at < k - 2)):
                r, b = row[some], bound[some]
                ranks[r, b] = self._ranks(parts[r, b], parts[r, b + 1])
        n = np.zeros(len(words), np.int64)
        for w, ids in done:
            n[w] = ids.shape[1]
        first, out = np.cumsum(n) - n, np.zeros(n.sum(), np.uint32)
        for w, ids in done:
            out[first[w][:, None] + np.arange(ids.shape[1])] = ids
        return out, n

    @functools.cached_property
    def _rank_of(self) -> dict[int, int]:
        full = self.pairs.keys != 0
        return dict(zip(self.pairs.keys[full].tolist(), self.pairs.values[full].tolist()))

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one word by a heap of ranks, parts being linked to their neighbours."""
        rank_of, joined = self._rank_of, self.joined.tolist()
        parts, n = ids.tolist(), len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        found = self._ranks(ids[:-1], ids[1:]).tolist()
        heap = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(found) if rank != _NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue  # one of them has been merged since
            parts[i], parts[j], after[i] = joined[rank], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank_of.get((parts[a] << 32) + parts[b] + 1)) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of texts, concatenated, and how many each has."""
        words = [[p] if ONE_WORD(p) or p in self.apart else self.words.findall(p) for p in pieces]
        flat = [w for ws in words for w in ws]
        ids, n = self.merge([w.encode() for w in flat])
        first = np.cumsum(n) - n
        for i in (i for i, w in enumerate(flat) if w in self.apart) if self.apart else ():
            ids[first[i]], n[i] = self.apart[flat[i]], 1
        ids = runs(ids, first, n)
        per_piece = np.fromiter(map(len, words), np.int64, len(words))
        return ids, np.diff(np.append(0, np.cumsum(n))[np.append(0, np.cumsum(per_piece))])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for; ids beyond the vocabulary stand for none."""
        ids = ids[ids < len(self.text_size)].astype(np.int64)
        return runs(self.text, self.text_first[ids], self.text_size[ids])


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, pattern: str) -> tuple[BytePairs, PieceIndex]:
    """One vocabulary and its remembered pieces for all tasks that a worker runs."""
    pairs = BytePairs(tokenizer_json, pattern)
    return pairs, PieceIndex(pairs.encode_pieces, tuple(pairs.apart))


def token_ids(spark: SparkSession, tokenizer_json: str, text: Column) -> Column:
    """The token ids of a text as little-endian unsigned 32-bit integers, in a binary column.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library. Its
    added tokens are found in texts; none are put around them. Null and empty texts have no ids.
    """
    sent = spark.sparkContext.broadcast((tokenizer_json, word_pattern()))

    def encode(texts: pa.Array) -> pa.Array:
        _, index = _encoder(*sent.value)
        return _binary(index.encoded(texts), 4, pa.large_binary()).cast(pa.binary())

    return F.arrow_udf(encode, "binary")(text.cast("string"))


def text_of_ids(spark: SparkSession, tokenizer_json: str, ids: Column) -> Column:
    """The text that a binary column of ``token_ids`` stands for. Bytes that aren't UTF-8, as
    ids of any order can give, become replacement characters. Null has an empty text."""
    sent = spark.sparkContext.broadcast((tokenizer_json, word_pattern()))

    def decode(column: pa.Array) -> pa.Array:
        pairs, _ = _encoder(*sent.value)

        def texts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, _, raw, offsets in slices(column, 1 << 20):
                known = np.frombuffer(raw.tobytes(), "<u4").astype(np.int64)
                size = np.append(pairs.text_size, 0)[np.minimum(known, len(pairs.text_size))]
                yield pairs.decode(known), np.diff(np.append(0, np.cumsum(size))[offsets // 4])

        found = _binary(texts(), 1, pa.large_binary())
        try:
            return found.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in found.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def _binary(found: Iterator[tuple[np.ndarray, np.ndarray]], width: int, kind: pa.DataType) -> pa.Array:
    """An Arrow column of values that come concatenated, with the number of each row's."""
    found = list(found)
    values, n = zip(*found) if found else ((), ())
    data = np.concatenate([v.astype(f"<u{width}", copy=False) for v in values]) if values else np.zeros(0, np.uint8)
    offsets = np.append(0, np.cumsum(np.concatenate(n) if n else [])).astype(np.int64) * width
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: its number of tokens and the SHA-256 of its
    ids and of the text that they stand for."""
    tokenizer = tokenizer_file()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    encoded = docs.select("doc_id", token_ids(spark, tokenizer, F.col("text")).alias("ids"))
    decoded = encoded.withColumn("text", text_of_ids(spark, tokenizer, F.col("ids")))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
