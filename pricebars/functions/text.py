"""String cleaning shared by the symbol, watchlist and request-log jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only ' ')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_symbol(col: Column | str) -> Column:
    """Trim and upper-case a typed symbol; blank input becomes NULL."""
    s = F.upper(strip(col))
    return F.when(s != "", s)


def client_of(forwarded_for: str = "forwarded_for", peer_host: str = "peer_host") -> Column:
    """The client a request is counted against: the first forwarded-for entry,
    trimmed (possibly empty), else the peer host, else 'unknown'."""
    ff = F.col(forwarded_for)
    peer = F.col(peer_host)
    first = strip(F.substring_index(ff, ",", 1))
    return (F.when(ff.isNotNull() & (ff != ""), first)
            .when(peer.isNotNull() & (peer != ""), peer)
            .otherwise(F.lit("unknown")))
