"""What streams remember for each key, in Spark's own state store.

A batch reads and writes the state of what its own rows can change. Rows may arrive late: each
processor keeps enough to correct what it said before, and emits only what differs.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming import StatefulProcessor


def packed(frame: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(frame, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def decide(frame: pd.DataFrame, limit: int, window_us: int) -> np.ndarray:
    """Whether each request is admitted, for rows (client_code, ts_us, past) in order.

    ``past`` is True for requests that are known to be admitted and only fill the window. A request
    with fewer than ``limit`` others in the window before it is admitted whatever was decided on
    these; only a client's requests from the first other one on are replayed, until a calm one.
    """
    client, times, past = (frame[c].to_numpy() for c in ("client_code", "ts_us", "past"))
    admitted, before = np.ones(len(frame), bool), max(len(frame) - limit, 0)
    busy = (client[limit:] == client[:before]) & (times[limit:] - times[:before] <= window_us)
    window, last = deque(), -1
    for k in (np.flatnonzero(busy) + limit).tolist():
        t = int(times[k])
        if k != last + 1:  # the request before is calm, so no more than ``limit`` are in the window
            window = deque(times[k - limit:k][admitted[k - limit:k]].tolist())
        while window and window[0] < t - window_us:
            window.popleft()
        admitted[k] = past[k] or len(window) < limit
        if admitted[k]:
            window.append(t)
        last = k
    return admitted


class ClientQuota(StatefulProcessor):
    """Rate-limit decisions of a group of clients.

    Requests are kept by pages of time. Decisions in a page depend on its own requests and on those
    admitted in the last window before it, so late requests are decided in their page, and the
    next pages only as far as what they start from has changed.
    """

    def __init__(self, limit: int, window_us: int, page_us: int = 86_400_000_000):
        self.limit, self.window_us, self.page_us = limit, window_us, max(page_us, window_us)

    def init(self, handle) -> None:
        self.pages = handle.getMapState("pages", "page long", "requests binary")

    def _load(self, page: int) -> pd.DataFrame:
        """A page's requests (request_id, client, ts_us, admitted); none if there is no such page."""
        if not self.pages.containsKey((page,)):
            return pd.DataFrame({"request_id": np.array([], "int64"), "client": np.array([], object),
                                 "ts_us": np.array([], "int64"), "admitted": np.array([], bool)})
        return pa.ipc.open_stream(self.pages.getValue((page,))[0]).read_pandas()

    def _save(self, page: int, requests: pd.DataFrame) -> None:
        self.pages.updateValue((page,), (packed(requests),))

    def handleInputRows(self, key, rows, timerValues):
        came = pd.concat(list(rows), ignore_index=True)
        exempt = came[came["exempt"]]
        if len(exempt):
            yield exempt[["request_id", "client"]].assign(admitted=True)
        came = came[~came["exempt"]].drop_duplicates("request_id")
        new = dict(list(came[["request_id", "client", "ts_us"]].groupby(came["ts_us"] // self.page_us)))
        todo, before = sorted(new), (None, None)
        while todo:
            page = heapq.heappop(todo)
            known = self._load(page).assign(before=lambda x: x["admitted"].astype("int8"))
            every = known
            if page in new:
                arrived = new[page][~new[page]["request_id"].isin(known["request_id"])]
                every = pd.concat([known, arrived.assign(admitted=False, before=np.int8(-1))], ignore_index=True)
            earlier = before[1] if before[0] == page - 1 else self._load(page - 1)
            start = page * self.page_us - self.window_us
            earlier = earlier[earlier["admitted"] & (earlier["ts_us"] >= start)]
            x = pd.concat([earlier.assign(past=True, before=np.int8(1)), every.assign(past=False)], ignore_index=True)
            x["client_code"] = pd.factorize(x["client"])[0]
            x = x.sort_values(["client_code", "ts_us", "request_id"], ignore_index=True)
            x["admitted"] = decide(x, self.limit, self.window_us)
            x = x[~x["past"]]
            changed = x[x["admitted"].astype("int8") != x["before"]]
            x = x[["request_id", "client", "ts_us", "admitted"]]
            before = page, x
            if len(changed):
                yield changed[["request_id", "client", "admitted"]]
                self._save(page, x)
                late = changed["ts_us"].max() >= (page + 1) * self.page_us - self.window_us
                if late and todo[:1] != [page + 1] and self.pages.containsKey((page + 1,)):
                    heapq.heappush(todo, page + 1)

    def close(self) -> None:
        pass


class MinuteCounts(StatefulProcessor):
    """Requests per client and minute, each request_id once, for a share of a day's minutes.

    The requests of a share are one value, so a batch reads and writes few values, not one for each
    request and one for each minute.
    """

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "requests binary")

    def handleInputRows(self, key, rows, timerValues):
        came = pd.concat(list(rows), ignore_index=True)[["request_id", "client", "minute"]].drop_duplicates("request_id")
        known = pa.ipc.open_stream(self.seen.get()[0]).read_pandas() if self.seen.exists() else came[:0]
        came = came[~came["request_id"].isin(known["request_id"])]
        if len(came):
            every = pd.concat([known, came], ignore_index=True) if len(known) else came.reset_index(drop=True)
            self.seen.update((packed(every),))
            minute = every.groupby(["client", "minute"], dropna=False, sort=False).ngroup().to_numpy()
            changed, at = np.unique(minute[len(known):], return_index=True)
            yield every.loc[at + len(known), ["client", "minute"]].assign(requests=np.bincount(minute)[changed])

    def close(self) -> None:
        pass
