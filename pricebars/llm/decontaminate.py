"""Find benchmark items in documents.

An item occurs where a window of its words stands word for word in a text. Searching is
a set join with prefix filtering: a window can only occur where its rarest word does, so
each window is looked up by that word alone, then held to its place in the text and
compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import ALPHANUMERIC, Stretches, Words, slices

_FILTER_BITS = 22
RESULT = "n_words long, spans array<long>, items array<string>"


def _member(sorted_values: np.ndarray, near: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``values`` that ``sorted_values`` holds, and where it holds them."""
    at = np.flatnonzero(near[values >> np.uint64(64 - _FILTER_BITS)])
    found = np.minimum(np.searchsorted(sorted_values, values[at]), len(sorted_values) - 1)
    same = sorted_values[found] == values[at]
    return at[same], found[same]


def _near(sorted_values: np.ndarray) -> np.ndarray:
    near = np.zeros(1 << _FILTER_BITS, bool)
    near[sorted_values >> np.uint64(64 - _FILTER_BITS)] = True
    return near


class Windows:
    """The distinct windows of a set of items, by their rarest word. All is held in arrays: about
    70 bytes for each word of the items."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.items, self.longest = [i for i, _ in items], size
        hashes, parts, before = [np.zeros(0, np.uint64)], [], 0
        for first, last, raw, offsets in slices(pa.array([t for _, t in items], pa.large_string())):
            words = Words(raw, offsets, ALPHANUMERIC)
            h, n_words = words.hashes(), np.diff(words.first)
            size_of = np.minimum(size, n_words)
            n = np.where(size_of > 0, n_words - size_of + 1, 0)
            start = np.repeat(words.first[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
            long = np.repeat(size_of, n)
            parts.append((Stretches(h).hash(start, start + long), np.repeat(np.arange(first, last), n), start + before, long))
            hashes.append(h)
            before += len(h)
        self._sequence = np.concatenate(hashes)
        self.words = np.unique(self._sequence)
        self._windows = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, t) for t in (np.uint64, *[np.int64] * 3)]

    def index(self, counts: np.ndarray) -> None:
        """Order each window's words by ``counts`` (of ``self.words``) and keep the rarest."""
        hashes, item, start, size = self._windows
        distinct, one, window = np.unique(hashes, return_index=True, return_inverse=True)
        start, size = start[one], size[one]
        number = np.searchsorted(self.words, self._sequence)
        place, rarest = np.zeros(len(one), np.int64), number[start]
        for k in range(1, self.longest):
            longer = np.flatnonzero(size > k)
            if not len(longer):
                break
            new, old = number[start[longer] + k], rarest[longer]
            rarer = (counts[new] < counts[old]) | ((counts[new] == counts[old]) & (new < old))
            place[longer[rarer]], rarest[longer[rarer]] = k, new[rarer]
        order = np.argsort(rarest, kind="stable")
        self.hash, self.place, self.size = distinct[order], place[order], size[order]
        key, first = np.unique(rarest[order], return_index=True)
        self.key, self.first = self.words[key], np.append(first, len(order))
        self.near = _near(self.key)
        # The items of each window, one window after the other.
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        owned = np.unique(rank[window] * len(self.items) + item) if len(item) else item
        self.owner = owned % max(1, len(self.items))
        self.owned = np.searchsorted(owned, np.arange(len(order) + 1) * len(self.items))
        del self._windows, self._sequence, self.words

    def owners(self, window: int) -> list[str]:
        """The ids of the items that have a window."""
        return [self.items[i] for i in self.owner[self.owned[window]:self.owned[window + 1]] if self.items[i] is not None]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends, in words, of all windows found, and which windows they are."""
        h = words.hashes()
        at, key = _member(self.key, self.near, h)
        n = self.first[key + 1] - self.first[key]
        window = np.repeat(self.first[key], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(at, n) - self.place[window]
        end = start + self.size[window]
        text = np.searchsorted(words.first, np.repeat(at, n), side="right") - 1
        inside = (start >= words.first[text]) & (end <= words.first[text + 1])
        start, end, window = start[inside], end[inside], window[inside]
        same = Stretches(h).hash(start, end) == self.hash[window]
        return start[same], end[same], window[same]


def _item_sets(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in sets of about ``most`` characters; one empty set if no item has a text."""
    rows, size, none = [], 0, True
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        rows.append(tuple(row))
        size += len(row[1])
        if size >= most:
            yield rows
            rows, size, none = [], 0, False
    if rows or none:
        yield rows


def _word_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (sorted hashes) occurs in all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value
        near, total = _near(known), np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, raw, offsets in slices(batch["text"]):
                total += np.bincount(_member(known, near, Words(raw, offsets, ALPHANUMERIC).hashes())[1],
                                     minlength=len(known))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["word", "n"])

    counts = np.zeros(len(words), np.int64)
    if len(words):
        found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
        for word, n in found.toLocalIterator():
            counts[word] = n
    return counts


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, name: str = "found",
                         set_chars: int = 20_000_000) -> DataFrame:
    """Add column ``name`` to ``docs``, a struct of the text's ``n_words``, the ``spans`` of
    words that lie in an occurring window (start * 2^32 + end, apart from each other) and
    the ids of the ``items`` that occur.

    Words are runs of ASCII digits and letters (A-Z in lower case) and non-ASCII
    characters. A window is ``window`` consecutive words of an item, or all words of a
    shorter one. Null or empty texts have no words; items without words or with a null
    text never occur; an item without an id marks words but isn't named. Items are sent to
    the executors in sets of ``set_chars`` characters; each further set is another pass
    over the texts. Other columns of ``docs`` are kept, but for one called ``name``.
    """
    docs = docs.withColumn(name, F.struct(F.lit(0).cast("long").alias("n_words"),
                                          F.array().cast("array<long>").alias("spans"),
                                          F.array().cast("array<string>").alias("items")))
    for items in _item_sets(benchmark, set_chars):
        windows = Windows(items, window)
        windows.index(_word_counts(docs, windows.words))
        docs = docs.withColumn(name, _search(docs.sparkSession.sparkContext.broadcast(windows))(
            F.col("text").cast("string"), F.col(name)))
    return docs


def _search(sent):
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        windows: Windows = sent.value
        n_words, spans, items = [], [], []
        old_spans, old_items = before.field("spans"), before.field("items").to_pylist()
        for first, last, raw, offsets in slices(texts):
            words = Words(raw, offsets, ALPHANUMERIC)
            depth = np.zeros(len(words) + 1, np.int64)
            if len(windows.key):
                start, end, window = windows.occurrences(words)
            else:
                start = end = window = np.zeros(0, np.int64)
            old = old_spans.slice(first, last - first)
            packed = old.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            base = np.repeat(words.first[:-1], old.value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(depth, np.concatenate((start, (packed >> 32) + base)), 1)
            np.add.at(depth, np.concatenate((end, (packed & 0xFFFFFFFF) + base)), -1)
            hit = np.cumsum(depth)[:-1] > 0
            new_text = np.zeros(len(words) + 1, bool)
            new_text[words.first] = True
            begins = np.flatnonzero(hit & (~np.append(False, hit[:-1]) | new_text[:-1])) if len(hit) else start[:0]
            ends = np.flatnonzero(hit & (~np.append(hit[1:], False) | new_text[1:])) + 1 if len(hit) else start[:0]
            text = np.searchsorted(words.first, begins, side="right") - 1
            base = words.first[text]
            cut = np.searchsorted(text, np.arange(last - first + 1))
            packed = (((begins - base) << 32) | (ends - base)).tolist()
            found = [set(x) for x in old_items[first:last]]
            for t, w in set(zip((np.searchsorted(words.first, start, side="right") - 1).tolist(), window.tolist())):
                found[t].update(windows.owners(w))
            n_words += words.counts().tolist()
            spans += [packed[a:b] for a, b in zip(cut[:-1], cut[1:])]
            items += [sorted(x) for x in found]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "spans", "items"])

    return F.arrow_udf(search, RESULT)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words stand in benchmark windows and which items occur."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"),
                      lambda n, s: n + s.bitwiseAND(F.lit(0xFFFFFFFF)) - F.shiftright(s, 32))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
