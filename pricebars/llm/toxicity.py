"""Score texts for toxicity with a small recurrent network.

Every word enters as two numbers, one looked up for the word and one for its most telling
characters (its beginnings, and stretches inside it), both learned from labelled texts. A bidirectional gated recurrent network reads
windows of words that overlap, attention pools each window, and a text scores as its worst
window. Training is plain numpy on a bounded sample; scoring covers every word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import SPACED, Stretches, Words, mix, slices

WINDOW, STRIDE = 48, 36
_HIDDEN, _STRETCH, _SLOT_BITS = 6, 6, 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class RecurrentNetwork:
    """Two gated recurrent layers, one for each direction, and attention pooling."""

    def __init__(self, inputs: int = 2, hidden: int = _HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.4).astype(np.float32)
        self.p = {"W": draw(2, inputs, 3 * hidden), "U": draw(2, hidden, 3 * hidden),
                  "b": np.zeros((2, 1, 3 * hidden), np.float32), "attend": draw(2 * hidden),
                  "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows ``x`` (step, window, input); ``real`` marks steps that hold a
        word. ``keep`` receives what ``backward`` needs."""
        p, (steps, n, _), k = self.p, x.shape, self.p["U"].shape[1]
        both = np.stack((x, x[::-1]), 1)
        given = both @ p["W"] + p["b"]
        h, states = np.zeros((2, n, k), np.float32), np.empty((steps, 2, n, k), np.float32)
        for t in range(steps):
            past = h @ p["U"]
            gates = _sigmoid(given[t, :, :, :2 * k] + past[:, :, :2 * k])
            z, r = gates[:, :, :k], gates[:, :, k:]
            new = np.tanh(given[t, :, :, 2 * k:] + r * past[:, :, 2 * k:])
            if keep is not None:
                keep.append((h, z, r, new, past[:, :, 2 * k:]))
            h = new + z * (h - new)
            states[t] = h
        seen = np.concatenate((states[:, 0], states[::-1, 1]), 2)
        weight = np.where(real, seen @ p["attend"], np.float32(-1e9))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnk->nk", weight, seen)
        if keep is not None:
            keep.append((both, seen, weight, pooled))
        return pooled @ p["out"] + p["bias"]

    def backward(self, keep: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given the loss's slope at each logit."""
        p, (both, seen, weight, pooled), k = self.p, keep[-1], self.p["U"].shape[1]
        g = {"out": slope @ pooled, "bias": slope.sum(keepdims=True)}
        pool = slope[:, None] * p["out"]
        pull = np.einsum("tnk,nk->tn", seen, pool)
        pull = weight * (pull - (weight * pull).sum(0))
        g["attend"] = np.einsum("tn,tnk->k", pull, seen)
        direct = weight[:, :, None] * pool + pull[:, :, None] * p["attend"]
        direct = np.stack((direct[:, :, :k], direct[::-1, :, k:]), 1)
        g |= {"W": np.zeros_like(p["W"]), "U": np.zeros_like(p["U"]), "b": np.zeros_like(p["b"])}
        back = np.zeros_like(direct[0])
        for t in range(len(direct) - 1, -1, -1):
            h, z, r, new, past = keep[t]
            back = back + direct[t]
            new_in = back * (1 - z) * (1 - new * new)
            gates = np.concatenate((back * (h - new) * z * (1 - z), new_in * past * r * (1 - r)), 2)
            given, state = np.concatenate((gates, new_in), 2), np.concatenate((gates, new_in * r), 2)
            g["W"] += both[t].transpose(0, 2, 1) @ given
            g["b"] += given.sum(1, keepdims=True)
            g["U"] += h.transpose(0, 2, 1) @ state
            back = back * z + state @ p["U"].transpose(0, 2, 1)
        return g

    def fit(self, x: np.ndarray, real: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.01) -> None:
        """Minimise the log loss with Adam; the order of windows is fixed by a seed."""
        rng, step = np.random.default_rng(2), 0
        mean, square = ({n: np.zeros_like(v) for n, v in self.p.items()} for _ in range(2))
        while step < steps:
            order = rng.permutation(len(y))
            for i in range(0, len(y), 256):
                some, keep = order[i:i + 256], []
                slope = (_sigmoid(self.forward(x[:, some], real[:, some], keep)) - y[some]) / np.float32(len(some))
                step += 1
                for n, g in self.backward(keep, slope.astype(np.float32)).items():
                    mean[n] += 0.1 * (g - mean[n])
                    square[n] += 0.001 * (g * g - square[n])
                    self.p[n] -= (rate * (mean[n] / (1 - 0.9**step))
                                  / (np.sqrt(square[n] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _characters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word, the slot of the up to ``_STRETCH`` bytes of the word that
    end there; beginnings have slots of their own. Also each word's first place in them."""
    length = words.ends - words.starts
    first = np.cumsum(length) - length
    start = np.repeat(words.starts, length)
    end = start + np.arange(length.sum()) - np.repeat(first, length) + 1
    begin = np.maximum(start, end - _STRETCH)
    slot = Stretches(words.bytes()).hash(begin, end) ^ (np.uint64(1 << 63) * (begin == start).astype(np.uint64))
    return (slot >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), first


def _odds(bad: np.ndarray, good: np.ndarray, share: float, prior: float = 20.0) -> np.ndarray:
    """How much likelier toxic contexts are than elsewhere (log), held near 0 for rare cases."""
    return np.log((bad + prior * share) / (good + prior * (1 - share)) * (1 - share) / share)


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all windows (step, window), which are real, and each text's first
    window. A text without words has one window of padding."""
    n = words.counts()
    per_text = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    first = np.cumsum(per_text) - per_text
    text = np.repeat(np.arange(len(n)), per_text)
    start = words.first[text] + (np.arange(len(text)) - first[text]) * STRIDE
    at = start + np.arange(WINDOW)[:, None]
    return at, at < words.first[text + 1], first


class ToxicityModel:
    """Word and character scores learned from labelled texts, and the network over them."""

    def __init__(self, texts: list[str], toxic: list[int], steps: int = 400):
        y = np.array(toxic, bool)
        self.learned = bool(y.any() and not y.all())
        column = pa.array(texts, pa.large_string())
        found = [self._contexts(column, chosen) for chosen in (y, ~y)]
        share = float(np.clip(len(found[0][0]) / max(1, len(found[0][0]) + len(found[1][0])), 1e-3, 1 - 1e-3))
        self.words, word = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        bad = np.bincount(word[:len(found[0][0])], minlength=len(self.words))
        odds = _odds(bad, np.bincount(word, minlength=len(self.words)) - bad, share)
        kept = np.abs(odds) > 0.7
        self.words, self.odds = self.words[kept], odds[kept].astype(np.float32)
        self.characters = _odds(found[0][1], found[1][1], share).astype(np.float32)
        self.network = RecurrentNetwork()
        if len(y):
            self._train(column, y, steps)

    @staticmethod
    def _contexts(column: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word of each distinct pair of neighbours in the chosen texts, and how often
        those words have each stretch of characters. Passages that many texts share thus
        count once, and their words aren't taken for signs."""
        pairs, found = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for first, last, raw, offsets in slices(column):
            words = Words(raw, offsets, SPACED)
            h = words.hashes()
            pairs.append(np.where(np.repeat(chosen[first:last], words.counts()), mix(h + mix(np.roll(h, -1))), 0))
            found.append(h)
        pairs, found = np.concatenate(pairs), np.concatenate(found)
        new = np.zeros(len(pairs), bool)
        new[np.unique(pairs, return_index=True)[1]] = True
        new &= pairs > 0
        counts, at = np.zeros(1 << _SLOT_BITS, np.int64), 0
        for _, _, raw, offsets in slices(column):
            words = Words(raw, offsets, SPACED)
            slot, _ = _characters(words)
            of = np.repeat(new[at:at + len(words)], words.ends - words.starts)
            counts += np.bincount(slot[of], minlength=len(counts))
            at += len(words)
        return found[new], counts

    def _word_scores(self, words: Words) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.float32)
        h = words.hashes()
        at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        return np.where(self.words[at] == h, self.odds[at], np.float32(0))

    def _inputs(self, words: Words) -> np.ndarray:
        """A row for each word, and one of zeros for padding."""
        x = np.zeros((len(words) + 1, 2), np.float32)
        if len(words):
            slot, first = _characters(words)
            x[:-1, 0] = self._word_scores(words)
            x[:-1, 1] = np.maximum.reduceat(self.characters[slot], first)
        return x

    def _train(self, column: pa.Array, y: np.ndarray, steps: int, rounds: int = 4) -> None:
        """A label holds for the text, so it is taught on the text's most suspicious window:
        first by the inputs alone, then by what the network has learned so far."""
        xs, reals, counts = [], [], []
        for _, _, raw, offsets in slices(column):
            x, real, first = self._text_windows(Words(raw, offsets, SPACED))
            xs.append(x)
            reals.append(real)
            counts.append(np.diff(np.append(first, x.shape[1])))
        x, real, counts = np.concatenate(xs, 1), np.concatenate(reals, 1), np.concatenate(counts)
        text, first = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
        suspicion = x.sum(2).max(0)
        for _ in range(rounds):
            worst = np.lexsort((-suspicion, text))[first]
            self.network.fit(x[:, worst], real[:, worst], y.astype(np.float32), steps // rounds)
            suspicion = self._logits(x, real)

    def _text_windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, real, first = _windows(words)
        x = self._inputs(words)[np.where(real, at, len(words))]
        real[0] = True
        return x, real, first

    def _logits(self, x: np.ndarray, real: np.ndarray, group: int = 2048) -> np.ndarray:
        return np.concatenate([self.network.forward(x[:, i:i + group], real[:, i:i + group])
                               for i in range(0, x.shape[1], group)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic, from all of its windows; 0 without labels of
        both kinds, as nothing then speaks against a text."""
        if not self.learned:
            return np.zeros(len(texts))
        scores = [np.zeros(0)]
        for _, _, raw, offsets in slices(texts, 1 << 19):
            x, real, first = self._text_windows(Words(raw, offsets, SPACED))
            scores.append(_sigmoid(np.maximum.reduceat(self._logits(x, real), first)).astype(float))
        return np.concatenate(scores)


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 1500,
                   longest: int = 100_000) -> ToxicityModel:
    """Train on up to ``most`` texts with label 1 and twice as many with label 0, drawn by
    a hash of their id among the rows of ``labels`` (``doc_id, toxic``) for which ``usable``
    holds. Texts above ``longest`` characters aren't learned from. Without usable labels
    of both kinds every text scores 0. Repeated rows teach once; a document with several labels
    counts as toxic if one says so."""
    drawn = (labels.where(F.col("toxic").isin(0, 1)).where(F.lit(True) if usable is None else usable)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("_at", F.xxhash64("doc_id")))
    pick = lambda label, n: drawn.where(F.col("toxic") == label).orderBy("_at", "doc_id").limit(n)
    ids = pick(1, most).union(pick(0, 2 * most)).select(F.col("doc_id").alias("_id"), "toxic")
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id"))  # 3 * most rows
            .where(F.length("text") <= longest).select("doc_id", "text", "toxic").collect())
    texts = {r.text: r.toxic for r in sorted(rows, key=lambda r: (r.doc_id, r.text, r.toxic))}  # copies teach once
    return ToxicityModel(list(texts), list(texts.values()))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A column of scores from 0 to 1, for each row by its text alone. Null and empty texts score as texts without evidence."""
    sent = spark.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(sent.value.score(texts)), "double")(text.cast("string"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one in five, by id, is held out from learning."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
