"""Ordered per-group scans that run in Python workers on Arrow batches.

Only recurrences whose every step depends on the previous *rounded* value live
here: the exponential averages, the MACD signal line and the request quota. Each
function walks one symbol's table, or a sorted stream of client requests, once. This module imports nothing
from the package so it can be shipped to workers by value.
"""

from __future__ import annotations

import math
from collections import deque

import pyarrow as pa


def _half_away(x: float) -> float:
    t = math.trunc(x)
    f = x - t
    if f >= 0.5:
        t += 1
    elif f <= -0.5:
        t -= 1
    return float(t) + 0.0


def _rnd(x: float, scale: float) -> float:
    if x != x or x in (math.inf, -math.inf):
        return x
    return _half_away(x * scale) / scale


def ema_series(closes: list, alpha: float, seed: float | None = None) -> list:
    """``e[1] = close[1]`` (or the recurrence from ``seed``), then
    ``e[i] = rnd(alpha*close[i] + (1-alpha)*e[i-1], 6)``; NULL from the first
    NULL close onwards."""
    beta = 1.0 - alpha
    out = [None] * len(closes)
    e = seed
    for i, c in enumerate(closes):
        if c is None:
            break
        if e is None:
            e = c
        else:
            e = _rnd(alpha * c + beta * e, 1e6)
        out[i] = e
    return out


def macd_series(fast: list, slow: list) -> tuple[list, list, list]:
    """MACD line, signal and histogram over rows where both averages exist.

    ``m = rnd(fast - slow, 6)``, ``s[1] = m[1]``, ``s = rnd(0.2*m + 0.8*s_prev, 6)``;
    outputs are the 6-place values rounded to 4 places.
    """
    n = len(fast)
    macd, sig, hist = [None] * n, [None] * n, [None] * n
    s = None
    for i in range(n):
        f, w = fast[i], slow[i]
        if f is None or w is None:
            continue
        m = _rnd(f - w, 1e6)
        s = m if s is None else _rnd(0.2 * m + 0.8 * s, 1e6)
        macd[i] = _rnd(m, 1e4)
        sig[i] = _rnd(s, 1e4)
        hist[i] = _rnd(m - s, 1e4)
    return macd, sig, hist


def make_ema_macd_scan(periods: tuple[int, ...], with_macd: bool):
    """Scan for one symbol: append ``ema_<n>`` for each period and, when asked,
    the MACD columns built from the first two periods."""

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by([("date", "ascending")])
        closes = table.column("close").to_pylist()
        emas = {}
        for n in periods:
            emas[n] = ema_series(closes, 2.0 / (n + 1))
            table = table.append_column(f"ema_{n}", pa.array(emas[n], pa.float64()))
        if with_macd:
            m, s, h = macd_series(emas[periods[0]], emas[periods[1]])
            table = (table.append_column("macd", pa.array(m, pa.float64()))
                     .append_column("macd_signal", pa.array(s, pa.float64()))
                     .append_column("macd_histogram", pa.array(h, pa.float64())))
        return table

    return scan


def macd_from_stored_scan(table: pa.Table) -> pa.Table:
    """MACD recomputed from stored averages of one symbol. Repeated dates keep a
    fixed order (by the averages) so the result is reproducible."""
    table = table.sort_by([("date", "ascending"), ("ema_12", "ascending"), ("ema_26", "ascending")])
    m, s, h = macd_series(table.column("ema_12").to_pylist(), table.column("ema_26").to_pylist())
    return (table.append_column("macd", pa.array(m, pa.float64()))
            .append_column("macd_signal", pa.array(s, pa.float64()))
            .append_column("macd_histogram", pa.array(h, pa.float64())))


def make_continue_scan(periods: tuple[int, ...]):
    """Continue each average from its stored seed (value and date columns
    ``seed_<n>``, ``seed_date_<n>``) over the later bars of one symbol."""

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by([("date", "ascending")])
        dates = table.column("date").to_pylist()
        closes = table.column("close").to_pylist()
        for n in periods:
            seeds = table.column(f"seed_{n}").to_pylist()
            seed_dates = table.column(f"seed_date_{n}").to_pylist()
            seed = seeds[0] if seeds else None
            seed_date = seed_dates[0] if seed_dates else None
            if seed is None:
                vals = ema_series(closes, 2.0 / (n + 1))
            else:
                start = next((i for i, d in enumerate(dates) if d > seed_date), len(dates))
                vals = [None] * start + ema_series(closes[start:], 2.0 / (n + 1), seed=seed)
            table = table.append_column(f"ema_{n}", pa.array(vals, pa.float64()))
        return table

    return scan


def _walk(ts: list, flags: list | None, limit: int, window_us: int, write_limit: int | None,
          window: deque, writes: deque, admitted: list, write_ok: list, lo: int = 0, hi: int | None = None) -> None:
    """Decide ``ts[lo:hi]`` in order from the quota state ``window`` (admitted
    times) and ``writes`` (admitted write times), updating both in place."""
    for i in range(lo, len(ts) if hi is None else hi):
        t = ts[i]
        low = t - window_us
        while window and window[0] < low:
            window.popleft()
        if len(window) < limit:
            admitted[i] = True
            window.append(t)
            if flags is not None and flags[i]:
                while writes and writes[0] < low:
                    writes.popleft()
                write_ok[i] = len(writes) < write_limit
                if write_ok[i]:
                    writes.append(t)


def make_quota_scan(limit: int, window_us: int, write_limit: int | None = None, keep: tuple = ()):
    """Sliding-window admission over partitions sorted by (client, spell, ts_us,
    request_id); the state starts empty at every new spell.

    A request is rejected when ``limit`` admitted requests already lie in
    ``[t - window, t]``; rejected requests take no quota. With ``write_limit``,
    requests flagged ``is_write`` that pass the first quota are also replayed
    against a second window of their own (``write_admitted``). Columns named in
    ``keep`` are passed through.
    """

    def scan(batches):
        current = None
        window: deque = deque()
        writes: deque = deque()
        for batch in batches:
            clients = batch.column("client").to_pylist()
            spells = batch.column("spell").to_pylist()
            ts = batch.column("ts_us").to_pylist()
            flags = batch.column("is_write").to_pylist() if write_limit is not None else None
            admitted = [False] * len(ts)
            write_ok = [None] * len(ts)
            lo = 0
            for i in range(len(ts) + 1):
                key = (clients[i], spells[i]) if i < len(ts) else None
                if i == len(ts) or key != current:
                    _walk(ts, flags, limit, window_us, write_limit, window, writes, admitted, write_ok, lo, i)
                    if i < len(ts):
                        current = key
                        window.clear()
                        writes.clear()
                        lo = i
            arrays = [batch.column(c) for c in keep] + [pa.array(admitted, pa.bool_())]
            names = [*keep, "admitted"]
            if write_limit is not None:
                arrays.append(pa.array(write_ok, pa.bool_()))
                names.append("write_admitted")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return scan


def make_cache_scan(lives_us: dict[str, int]):
    """Replay of cache entries over partitions sorted by (cache, entry, spell, ts_us, request_id):
    reads and hits per UTC day and cache. An entry starts empty at every new spell."""

    def scan(batches):
        current, filled = None, None
        for batch in batches:
            days = {}
            rows = zip(*(batch.column(c).to_pylist() for c in ("cache", "entry", "spell", "ts_us", "is_read")))
            for cache, entry, spell, t, is_read in rows:
                if (cache, entry, spell) != current:
                    current, filled = (cache, entry, spell), None
                if not is_read:
                    filled = None
                    continue
                counts = days.setdefault((t // 86_400_000_000, cache), [0, 0])
                counts[0] += 1
                if filled is not None and t - filled < lives_us[cache]:
                    counts[1] += 1
                else:
                    filled = t
            yield pa.RecordBatch.from_arrays([
                pa.array([d for d, _ in days], pa.int32()), pa.array([c for _, c in days], pa.string()),
                pa.array([n for n, _ in days.values()], pa.int64()), pa.array([h for _, h in days.values()], pa.int64())],
                ["day", "cache", "reads", "hits"])

    return scan
