"""Simple-8b: integers packed in 64-bit words (Anh and Moffat, 2010).

The top four bits of a word select how many values share its other sixty. A value of
more than sixty bits takes a word with selector 0 and is kept aside, in order. Blocks of
``BLOCK`` values start new words, so any block can be read from its offset alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word and bits of each, by selector.
COUNT = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``values``, beginning a word at each of ``starts`` (ascending, the first 0).

    Returns the words, the index of each start's first word, and the values kept aside.
    Words of all blocks are filled side by side, one of each block at a time.
    """
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64), values
    ends = np.append(starts[1:], n)
    last = np.repeat(ends, ends - starts)
    at = np.arange(n)
    selector = np.zeros(n, np.int8)
    for s in range(len(COUNT) - 1, 0, -1):
        # The next value that doesn't fit; a word may also be cut short by the block's end.
        stop = np.where(values >> np.uint64(BITS[s]), at, last)
        np.minimum.accumulate(stop[::-1], out=stop[::-1])
        selector[stop - at >= COUNT[s]] = s
    here, block, first, word_block = starts[ends > starts], np.flatnonzero(ends > starts), [], []
    while len(here):
        first.append(here)
        word_block.append(block)
        here = here + COUNT[selector[here]]
        going = here < ends[block]
        here, block = here[going], block[going]
    first, word_block = np.concatenate(first), np.concatenate(word_block)
    order = np.argsort(first, kind="stable")
    first, word_block = first[order], word_block[order]
    chosen = selector[first].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    more = np.flatnonzero(chosen)
    for k in range(int(COUNT[chosen].max())):
        more = more[COUNT[chosen[more]] > k]
        words[more] |= values[first[more] + k] << (BITS[chosen[more]] * k).astype(np.uint64)
    return words, np.searchsorted(word_block, np.arange(len(starts))), values[first[chosen == 0]]


def unpack(words: np.ndarray, aside: np.ndarray) -> np.ndarray:
    """The values of any run of words; ``aside`` has those of its selector 0."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNT[selector]
    word = np.repeat(np.arange(len(words)), count)
    place = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    bits = BITS[selector[word]]
    values = (words[word] >> (bits * place).astype(np.uint64)) & ((np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1))
    values[selector[word] == 0] = aside
    return values
