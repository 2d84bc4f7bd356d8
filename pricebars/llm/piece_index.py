"""Token ids of whole Arrow text columns, with pieces of texts remembered by their hash.

A byte-level tokenizer splits a text before it merges. Some of its splits show from the
bytes alone, such as those after a letter or before the last space in front of a word. The
pieces between them are hashed and looked up for a whole slice of texts at once; only
pieces that weren't met before are encoded. Hashes have 64 bits, so among a million
remembered pieces a new one meets a wrong entry once in 10^13 times.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pricebars.llm.words import byte_stretches, slices

#: Pieces that are one word of Latin letters, as most are.
ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch

LETTER, DIGIT, SPACE, BREAK, QUOTE, OTHER, UNKNOWN = range(7)
_KIND = np.full(256, UNKNOWN, np.uint8)
_KIND[:128] = OTHER
_KIND[[*range(65, 91), *range(97, 123)]] = LETTER
_KIND[48:58] = DIGIT
_KIND[[9, 10, 11, 12, 13]] = BREAK
_KIND[32] = SPACE
_KIND[39] = QUOTE

#: Whether a tokenizer always splits between two kinds, the left one in rows.
_SPLITS = np.zeros((7, 7), bool)
_SPLITS[LETTER, [DIGIT, SPACE, BREAK, QUOTE, OTHER]] = True
_SPLITS[DIGIT, [LETTER, SPACE, BREAK, QUOTE, OTHER]] = True
_SPLITS[OTHER, [LETTER, DIGIT, SPACE, BREAK]] = True
_SPLITS[QUOTE, [SPACE, BREAK]] = True
_VISIBLE = np.isin(np.arange(7), [LETTER, DIGIT, QUOTE, OTHER])


class HashIndex:
    """Whole numbers by 64-bit keys other than 0, for arrays of keys at once."""

    def __init__(self, bits: int = 12):
        self.keys, self.values, self.n = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int64), 0

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free one where it belongs."""
        last = len(self.keys) - 1
        at = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) & last
        met = self.keys[at]
        wrong = np.flatnonzero((met != keys) & (met != 0))
        while len(wrong):
            at[wrong] = (at[wrong] + 1) & last
            met = self.keys[at[wrong]]
            wrong = wrong[(met != keys[wrong]) & (met != 0)]
        return at

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for one that is absent."""
        at = self._places(keys)
        return np.where(self.keys[at] == keys, self.values[at], -1)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that are absent."""
        self.n += len(keys)
        if 2 * self.n > len(self.keys):
            full = self.keys != 0
            old = self.keys[full], self.values[full]
            bits = int(2 * self.n).bit_length() + 1
            self.keys, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int64)
            self._fill(*old)
        self._fill(keys, values)

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        while len(keys):
            at = self._places(keys)
            self.keys[at] = keys  # of keys that want the same slot, one stays
            here = self.keys[at] == keys
            self.values[at[here]] = values[here]
            keys, values = keys[~here], values[~here]


def runs(values: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The runs of ``n`` values from ``first`` on, one after the other."""
    ends = np.cumsum(n)
    return values[np.repeat(first - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]


def piece_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start, in bytes; ``offsets`` are the texts' own bounds.

    Every bound between pieces is one between the tokenizer's words, whatever stands around
    it. Not every bound between words is found: spaces stay with the word after them.
    """
    if not len(raw):
        return np.zeros(0, np.int64)
    kind = _KIND[raw]
    # Letters such as é or ß: two bytes, of which the first is C3.
    latin = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7))
    kind[latin] = kind[latin + 1] = LETTER
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = _SPLITS[kind[:-1], kind[1:]]
    bounds = offsets[(offsets > 0) & (offsets < len(raw))]
    inside = np.ones(len(raw), bool)  # whether the next byte belongs to the same text
    inside[bounds - 1] = inside[-1] = False
    word_next = np.append(_VISIBLE[kind[1:]], False) & inside
    cut[:-1] |= (kind == SPACE) & word_next
    cut[offsets] = True
    # A single line break is a word of its own.
    cut[1:-1] |= (kind[:-1] == BREAK) & word_next[:-1] & cut[:-2]
    return np.flatnonzero(cut[:-1])


class PieceIndex:
    """Encodes text columns and remembers the ids of their pieces.

    ``encode`` turns distinct pieces into their ids, concatenated, and how many each has.
    ``apart`` are strings that the tokenizer takes out of a text before it splits it. What is
    remembered is forgotten when it exceeds ``most`` ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], apart: tuple[str, ...] = (),
                 most: int = 4_000_000):
        self.encode, self.most = encode, most
        self.apart = [a.encode() for a in apart]
        self._forget()

    def _forget(self) -> None:
        self.index, self.ids, self.used = HashIndex(), np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, pieces: Callable[[np.ndarray], list[str]]) -> None:
        new = np.flatnonzero(self.index.find(hashes) < 0)
        distinct, at = np.unique(hashes[new], return_index=True)
        if not len(distinct):
            return
        ids, n = self.encode(pieces(new[at]))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids[:self.used], np.zeros(self.used + 2 * len(ids), np.uint32))
        self.ids[self.used:self.used + len(ids)] = ids
        self.index.add(distinct, (self.used + np.cumsum(n) - n) << 31 | n)
        self.used += len(ids)

    def encoded(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts, in order: their ids, concatenated, and how many each text has.
        Null and empty texts have none."""
        for _, _, raw, offsets in slices(texts):
            if self.used > self.most:
                self._forget()
            bounds, whole = offsets, []
            for mark in self.apart:
                whole += _found(raw, offsets, mark)
            if whole:
                bounds = np.unique(np.concatenate([offsets, np.ravel(whole)]))
            starts = piece_starts(raw, bounds)
            for a, b in whole:
                starts = starts[(starts <= a) | (starts >= b)]
            ends = np.append(starts[1:], len(raw))[:len(starts)]
            hashes = np.maximum(byte_stretches(raw).hash(starts, ends), np.uint64(1))
            data = raw.tobytes()
            self._learn(hashes, lambda at: [data[a:b].decode("utf-8", "replace") for a, b in
                                            zip(starts[at].tolist(), ends[at].tolist())])
            found = self.index.find(hashes)
            n = found & 0x7FFFFFFF
            total = np.append(0, np.cumsum(n))[np.searchsorted(starts, offsets)]
            yield runs(self.ids, found >> 31, n), np.diff(total)


def _found(raw: np.ndarray, offsets: np.ndarray, mark: bytes) -> list[tuple[int, int]]:
    """Where ``mark`` stands within texts, without overlaps."""
    data, found, at = raw.tobytes(), [], 0
    while (at := data.find(mark, at)) >= 0:
        end = at + len(mark)
        if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, end, side="left"):
            found.append((at, end))
            at = end
        else:
            at += 1
    return found
