"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["raw_prices", "stock_history", "crypto_payloads", "symbol_settings", "technical_indicators",
          "step_outcomes", "watchlist_changes", "api_requests"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if digits else v + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, root: str, limit: int = 5, digits: int | None = None) -> list[str]:
    """Differences between the two multisets of rows (empty when equal). ``digits`` compares numbers
    to that many digits only."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, root)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    only_s = list((a - b).elements())
    only_d = list((b - a).elements())
    if only_s or only_d:
        problems.append(f"rows: spark {len(s_rows)}, duckdb {len(d_rows)}; "
                        f"{len(only_s)} only in spark, {len(only_d)} only in duckdb")
        problems += [f"spark  {r}" for r in sorted(only_s, key=repr)[:limit]]
        problems += [f"duckdb {r}" for r in sorted(only_d, key=repr)[:limit]]
    return problems
