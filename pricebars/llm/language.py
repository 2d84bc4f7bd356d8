"""Tell the language of texts with error-correcting output codes.

Each language has a codeword. For every bit, a classifier over byte triples tells the
languages that have it from the others, and a text gets the language whose codeword the
answers miss least. Bits that separate languages better weigh more, and a text whose two
best codewords are close is flagged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import LOWER, slices

_SLOTS = 1 << 15
UNKNOWN = "und"


def _triples(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of the three bytes from each byte on, and which stay inside their text."""
    b = np.concatenate((LOWER[raw], np.zeros(2, np.uint8))).astype(np.uint32)
    code = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(0x9E3779B1)
    inside = np.ones(len(raw), bool)
    for k in (1, 2):
        ends = offsets[1:] - k
        inside[ends[ends >= offsets[:-1]]] = False
    return code >> np.uint32(17), inside


def codewords(n: int, bits_per_doubling: int = 12) -> np.ndarray:
    """Codewords of 1 and -1 for ``n`` languages, with columns that all split them differently."""
    if n <= 5:
        splits = np.arange(1, 2 ** max(n - 1, 0))
        return np.where(splits[None] >> np.arange(n)[:, None] & 1, 1, -1)
    rng, columns = np.random.default_rng(n), {}
    even_splits = math.comb(n, n // 2) // (2 - n % 2)
    while len(columns) < min(even_splits, bits_per_doubling * int(np.ceil(np.log2(n)))):
        column = rng.permutation(np.arange(n) % 2 * 2 - 1)
        columns[tuple(column * column[0])] = column
    return np.stack(list(columns.values()), 1)


class LanguageModel:
    """Triple weights for each bit, from counts of triples in each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages)).astype(np.float32)
        shares = np.array([(counts[x] + 0.1) / (counts[x] + 0.1).sum() for x in self.languages]).reshape(-1, _SLOTS)
        self.weights = np.zeros((_SLOTS, self.code.shape[1]), np.float32)
        self.reliability = np.ones(self.code.shape[1], np.float32)
        for b, bit in enumerate(self.code.T):
            yes, no = shares[bit > 0].mean(0), shares[bit < 0].mean(0)
            odds = np.log(yes / no)
            self.reliability[b] = ((yes - no) * odds).sum() / 2
            self.weights[:, b] = odds / max(self.reliability[b], 1e-6)
        self.reliability /= max(self.reliability.sum(), 1e-6)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and a score from 0 to 1."""
        names, scores = [], [np.zeros(0)]
        for first, last, raw, offsets in slices(texts, 1 << 19):
            letters = np.append(0, np.cumsum((LOWER[raw] >= 97) & (LOWER[raw] <= 122)))
            lettered = letters[offsets[1:]] > letters[offsets[:-1]]
            for i in np.flatnonzero(~lettered & (offsets[1:] > offsets[:-1])):
                lettered[i] = any(map(str.isalpha, raw[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
            if not self.languages:
                lettered[:] = False
            slot, inside = _triples(raw, offsets)
            kept = np.append(0, np.cumsum(inside))[offsets]
            sums = np.zeros((len(lettered), self.weights.shape[1]))
            some = kept[1:] > kept[:-1]
            if some.any():
                sums[some] = np.add.reduceat(self.weights[slot[inside]], kept[:-1][some], axis=0)
            margins = sums / np.maximum(1, np.diff(kept))[:, None]
            loss = np.log1p(np.exp(np.clip(-4 * margins[:, None] * self.code, -60, 60))) @ self.reliability
            if self.languages:
                best = loss.argmin(1)
                score = 1 / np.exp(4 * (loss.min(1, keepdims=True) - loss)).sum(1)
                names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            else:
                score = np.zeros(last - first)
                names += [UNKNOWN] * (last - first)
            scores.append(np.where(lettered, score, 0.0))
        return names, np.concatenate(scores)


def learn_languages(docs: DataFrame, usable: Column | None = None, most: int = 2000) -> LanguageModel:
    """Count triples of characters in whole texts of about ``most`` documents for each value of ``lang``,
    drawn by a hash of their id among the rows for which ``usable`` holds."""
    rows = docs.where("lang is not null and text is not null").where(F.lit(True) if usable is None else usable)
    counts = rows.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("_n") < F.lit(most * (1 << 30))
    drawn = rows.join(F.broadcast(counts), F.col("lang") == F.col("_lang")).where(draw)  # one row per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, last, raw, offsets in slices(batch["text"]):
                slot, inside = _triples(raw, offsets)
                text = np.repeat(np.arange(first, last), np.diff(offsets))
                for lang in set(langs[first:last]):
                    of = inside & (langs == lang)[text]
                    found[lang] = found.get(lang, 0) + np.bincount(slot[of], minlength=_SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(
            [n.astype("<f8").tobytes() for n in found.values()], pa.binary())], ["lang", "n"])

    total: dict[str, np.ndarray] = {}
    parted = drawn.select(F.col("lang").cast("string"), F.col("text").cast("string")).repartition("lang")
    for lang, n in parted.mapInArrow(count, "lang string, n binary").toLocalIterator():
        total[lang] = total.get(lang, 0) + np.frombuffer(n, "<f8")
    return LanguageModel(total)


def language(spark: SparkSession, model: LanguageModel, text: Column, unsure_below: float = 0.6) -> Column:
    """A struct of ``lang`` (``und`` without any letter), ``score`` and ``ambiguous``."""
    sent = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = sent.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(scores < unsure_below)],
                                          ["lang", "score", "ambiguous"])

    return F.arrow_udf(predict, "lang string, score double, ambiguous boolean")(text.cast("string"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; one in four, by id, is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language(spark, learn_languages(docs, ~held_out), F.col("text"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))
