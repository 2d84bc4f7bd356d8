"""The symbols that best fit many lists, computed for a block of symbols at a time.

The function runs in Python workers, which read every list twice per block. This module imports
nothing from the package so it can be shipped to workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PAIRS = 1 << 20  # entries of lists that are paired, or numbers that are summed, at a time
LISTS = 2048  # lists that are scored at a time


def _runs(size: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into runs of at most ``most`` in all, or of one item."""
    total, first = np.append(0, np.cumsum(size)), 0
    while first < len(size):
        last = max(first + 1, int(np.searchsorted(total, total[first] + most, side="right")) - 1)
        yield first, last
        first = last


def make_best_fits(symbols: int, width: int, n: int):
    """For each block of ``width`` symbols and each list, the ``n`` symbols that fit the list best.

    Rows are (block, scored, list, users, symbols), symbols being numbers below ``symbols``. Those of
    a block come together, first all lists to count who holds what, then all lists to be ``scored``.
    Only the likeness of the block's symbols to all others is held in memory.
    """
    def count(held: np.ndarray, holders: np.ndarray, base: int, begin: np.ndarray, size: np.ndarray, own: np.ndarray, users: np.ndarray) -> None:
        row = np.repeat(np.arange(len(size)), size)
        np.add.at(holders, own, users[row])
        here = np.flatnonzero((own >= base) & (own < base + width))
        for first, last in _runs(size[row[here]], PAIRS):
            e = here[first:last]
            k = size[row[e]]
            other = np.repeat(begin[row[e]] - np.cumsum(k) + k, k) + np.arange(k.sum())
            np.add.at(held.reshape(-1), own[other] * width + np.repeat(own[e] - base, k), np.repeat(users[row[e]], k))

    def liken(held: np.ndarray, holders: np.ndarray, base: int) -> None:
        """Turn how many lists hold two symbols into how alike these are."""
        here = holders[base:base + width]
        for i in range(0, symbols, LISTS):
            held[i:i + LISTS, :len(here)] /= np.sqrt(np.maximum(holders[i:i + LISTS, None] * here, 1))

    def best(alike: np.ndarray, base: int, begin: np.ndarray, size: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total = np.zeros((len(size), width))
        row = np.repeat(np.arange(len(size)), size)
        for i in range(0, len(own), PAIRS // width):
            part = row[i:i + PAIRS // width]
            new = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            total[part[new]] += np.add.reduceat(alike[own[i:i + len(part)]], new, axis=0)
        here = (own >= base) & (own < base + width)
        total[row[here], own[here] - base] = 0
        # Sums differ in their last digits by order; the first rounding takes these off.
        score = (np.rint(total * 1e12).astype(np.int64) + 500_000) // 1_000_000
        order = score * width + np.arange(width - 1, -1, -1)  # smaller numbers first among equals
        order = np.partition(order, max(width - n, 0), axis=1)[:, max(width - n, 0):]
        at, k = np.nonzero(order >= width)
        return at, base + width - 1 - order[at, k] % width, order[at, k] // width

    def best_fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, liked = None, False
        for batch in batches:
            part = batch["block"].to_numpy() * 2 + batch["scored"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist() + [len(part)]
            for start, end in zip(cuts, cuts[1:]):
                if part[start] // 2 != block:
                    block, liked = int(part[start]) // 2, False
                    held, holders = np.zeros((symbols, width)), np.zeros(symbols)
                if part[start] % 2 and not liked:
                    liken(held, holders, block * width)
                    liked = True
                for first in range(start, end, LISTS):
                    rows = batch.slice(first, min(LISTS, end - first))
                    own, size = rows["symbols"].flatten().to_numpy(), np.diff(rows["symbols"].offsets.to_numpy()).astype(np.int64)
                    begin = np.cumsum(size) - size
                    if not liked:
                        count(held, holders, block * width, begin, size, own.astype(np.int64), rows["users"].to_numpy())
                        continue
                    at, symbol, score = best(held, block * width, begin, size, own)
                    yield pa.RecordBatch.from_arrays([rows["list"].take(pa.array(at)), pa.array(symbol), pa.array(score)], ["list", "code", "score"])

    return best_fits
