"""Words and hashes of whole Arrow text columns, computed with numpy.

Texts are handled as their UTF-8 bytes. Hashes are polynomials over those bytes (or
over word hashes) modulo 2^64, read from running sums, so the hash of any stretch
costs the same however long it is. A batch is worked on in slices of about a
megabyte; only a single longer text makes a longer slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = int(_rng.integers(0, 2**61, dtype=np.uint64)) * 8 + 5
_powers = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words between white space, and of words of digits, letters and non-ASCII.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2^64."""
    have = _powers.get(inverse)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 20), pow(_BASE, -1, 2**64) if inverse else _BASE, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 1 << 22:
            _powers[inverse] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Stretches:
    """Hashes of any stretches of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])
        self.back = powers(len(values) + 1, inverse=True)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most: int = 1 << 20):
    """Yield ``(first, last, raw, offsets)`` for runs of rows of at most ``most`` bytes
    (or one row)."""
    pa.default_memory_pool().release_unused()  # Arrow else keeps what earlier batches took
    raw, offsets = text_buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, last, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """The words of a slice of texts: ``starts`` and ``ends`` in bytes, ``first`` the
    index of each text's first word (with one more entry for the end)."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, of: np.ndarray = SPACED):
        self.lower = LOWER[raw]
        inside = of[self.lower]
        cut = np.zeros(len(raw) + 1, bool)
        cut[offsets] = True
        before = np.concatenate(([False], inside[:-1])) & ~cut[:-1] if len(raw) else inside
        after = np.concatenate((inside[1:], [False])) & ~cut[1:] if len(raw) else inside
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def bytes(self) -> np.ndarray:
        """Random 64-bit values of the lower-case bytes, to hash stretches of them."""
        return _BYTE[self.lower]

    def hashes(self) -> np.ndarray:
        return Stretches(self.bytes()).hash(self.starts, self.ends)


#: By how many bytes of eight count: the mask that leaves these.
_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_PLACE, _SIZE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93))


def spaced_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between white space, A-Z in lower case, and the index of each text's
    first word (with one more entry for the end). Words are read eight bytes at a time, which is
    several times quicker than ``Words``, but gives no hashes of other stretches."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = (raw == 32) | (raw - np.uint8(9) < 5)
    edge = np.concatenate((~space[:1], space[1:] != space[:-1], ~space[-1:]))
    inner = offsets[(offsets > 0) & (offsets < len(raw))]
    meet = np.unique(inner[~(space[inner - 1] | space[inner])])  # a word ends and another begins
    edge = np.flatnonzero(edge)
    if len(meet):
        edge = np.insert(edge, np.repeat(np.searchsorted(edge, meet), 2), np.repeat(meet, 2))
    starts, sizes = edge[::2], edge[1::2] - edge[::2]
    eights = np.zeros(len(raw) // 8 + 2, np.uint64)
    eights.view(np.uint8)[:len(raw)] = raw
    _lower_eights(eights)

    def read(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        k, shift = at >> 3, (at & 7).astype(np.uint64) << np.uint64(3)
        both = eights[k] >> shift | eights[k + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return both & _BYTES[np.minimum(size, 8)]

    h = read(starts, sizes)
    long = np.flatnonzero(sizes > 8)
    if len(long):
        parts = sizes[long] + 7 >> 3
        begin = np.cumsum(parts) - parts
        place = np.arange(parts.sum()) - np.repeat(begin, parts)
        word = np.repeat(long, parts)
        h[long] = np.add.reduceat(mix(read(starts[word] + 8 * place, sizes[word] - 8 * place) + place.astype(np.uint64) * _PLACE), begin)
    return mix(h + sizes.astype(np.uint64) * _SIZE), np.searchsorted(starts, offsets)


def _lower_eights(eights: np.ndarray) -> None:
    """Put A-Z in lower case in each of the eight bytes of all numbers."""
    low = eights & np.uint64(0x7F7F7F7F7F7F7F7F)
    # The top bit of a byte's sum tells whether it is at least "A", and whether it is past "Z".
    upper = (low + np.uint64(0x3F3F3F3F3F3F3F3F) ^ low + np.uint64(0x2525252525252525)) & ~eights & np.uint64(0x8080808080808080)
    eights |= upper >> np.uint64(2)


def byte_stretches(raw: np.ndarray) -> Stretches:
    """Hashes of stretches of raw bytes, case kept."""
    return Stretches(_BYTE[raw])


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes, concatenated,
    with the index of each text's first one. A text of fewer words has them all as one
    shingle; a text without words has none."""
    counts = words.counts()
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(n)))
    text = np.repeat(np.arange(len(n)), n)
    start = words.first[:-1][text] + np.arange(first[-1]) - first[:-1][text]
    hashes = Stretches(words.hashes()).hash(start, np.minimum(start + size, words.first[1:][text]))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][n > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[first]
