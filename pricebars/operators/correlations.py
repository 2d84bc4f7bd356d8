"""Correlations of many series at once, as matrix products over blocks of symbols.

The function runs in Python workers, one call for each two blocks. This module imports nothing from
the package so it can be shipped to workers by value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 1024  # spans that are held as a dense matrix at a time
HUGE = 1e100  # squares of larger returns may overflow


def _exact(x: np.ndarray, y: np.ndarray, least_move: float) -> float | None:
    """The correlation of two short series by deviations from their means."""
    with np.errstate(all="ignore"):
        if np.fmin(np.ptp(x), np.ptp(y)) < least_move:
            return None
        x, y = x - x.mean(), y - y.mean()
        return float(x @ y / (np.sqrt(x @ x) * np.sqrt(y @ y)))


def make_block_correlations(least_move: float):
    """Compare the symbols of block ``i`` with those of block ``j``, from rows (i, j, block, symbol,
    spans, returns): how many spans two symbols share, and how their returns over these correlate.

    Six sums over the shared spans give a correlation. Where a sum of squares would lose digits, or
    the returns hardly differ, the pair is computed again from its own returns.
    """
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        table = table.combine_chunks()
        size = pc.list_value_length(table["spans"]).to_numpy()
        span, r = (pc.list_flatten(table[c]).to_numpy() for c in ("spans", "returns"))
        ends = np.cumsum(size)
        own = [slice(e - n, e) for e, n in zip(ends, size)]
        # Deviations from the median keep a steady growth out of the squares.
        usable = np.isfinite(r) & (np.abs(r) < HUGE)
        dev, odd = np.where(usable, r, 0.0), np.zeros(len(own), bool)
        for k, s in enumerate(own):
            odd[k] = not usable[s].all()
            dev[s] -= np.median(dev[s])
        block = table["block"].to_numpy()
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)

        row, (distinct, column) = np.repeat(np.arange(len(own)), size), np.unique(span, return_inverse=True)
        order = np.argsort(column, kind="stable")
        row, column, dev = row[order], column[order], dev[order]
        n, sa, sb, saa, sbb, sab = (np.zeros((len(a), len(b))) for _ in range(6))
        for start in range(0, len(distinct), WIDTH):
            at = slice(*np.searchsorted(column, (start, start + WIDTH)))
            held, x = (np.zeros((len(own), WIDTH)) for _ in range(2))
            held[row[at], column[at] - start] = 1
            x[row[at], column[at] - start] = dev[at]
            ha, hb, xa, xb = held[a], held[b].T, x[a], x[b].T
            n += ha @ hb
            sa += xa @ hb
            sb += ha @ xb
            saa += (xa * xa) @ hb
            sbb += ha @ (xb * xb)
            sab += xa @ xb

        p, q = np.nonzero(np.triu(n > 1, 1) if i == j else n > 1)
        n, sa, sb, saa, sbb, sab = (m[p, q] for m in (n, sa, sb, saa, sbb, sab))
        va, vb = saa - sa * sa / n, sbb - sb * sb / n
        p, q = a[p], b[q]
        odd = odd[p] | odd[q]
        flat = ((saa == 0) | (sbb == 0)) & ~odd
        sure = (va > 1e-4 * saa) & (vb > 1e-4 * sbb) & (np.minimum(va, vb) > n * least_move ** 2) & ~odd
        with np.errstate(all="ignore"):
            found = (sab - sa * sb / n) / (np.sqrt(va) * np.sqrt(vb))
        for k in np.flatnonzero(~flat & ~sure):
            x, y = own[p[k]], own[q[k]]
            _, u, v = np.intersect1d(span[x], span[y], assume_unique=True, return_indices=True)
            value = _exact(r[x][u], r[y][v], least_move)
            flat[k], found[k] = value is None, value or 0.0

        names = table["symbol"]
        rank = np.argsort(np.argsort(np.array(names.to_pylist(), dtype=object)))
        first = rank[p] < rank[q]
        return pa.table({"symbol_a": names.take(pa.array(np.where(first, p, q))), "symbol_b": names.take(pa.array(np.where(first, q, p))),
                         "spans": n.astype("int64"), "correlation": pa.array(found, mask=flat)})

    return compare
