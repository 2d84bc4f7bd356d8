"""Declared schemas of the stored tables and the landed provider data.

Spark reads every Parquet column as nullable, so the NOT NULL columns are listed
separately and checked on write (see ``pricebars.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
TS = T.TimestampType()

RAW_PRICES = T.StructType([
    T.StructField("symbol", S, False),
    T.StructField("asset_type", S, False),
    T.StructField("date", T.DateType(), False),
    T.StructField("open", D), T.StructField("high", D), T.StructField("low", D),
    T.StructField("close", D), T.StructField("volume", D),
    T.StructField("ingested_at", TS),
])

INDICATOR_COLUMNS = ["sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "rsi_14",
                     "macd", "macd_signal", "macd_histogram", "bb_upper", "bb_lower"]

TECHNICAL_INDICATORS = T.StructType(
    [T.StructField("symbol", S, False), T.StructField("date", T.DateType(), False)]
    + [T.StructField(c, D) for c in INDICATOR_COLUMNS]
    + [T.StructField("calculated_at", TS)]
)

PROCEDURE_AUDIT_LOG = T.StructType([
    T.StructField("run_id", S), T.StructField("procedure_name", S),
    T.StructField("started_at", TS), T.StructField("finished_at", TS),
    T.StructField("duration_seconds", D), T.StructField("rows_merged", T.LongType()),
    T.StructField("status", S), T.StructField("error_message", S),
])

DATA_QUALITY_REPORT = T.StructType([
    T.StructField("run_id", S), T.StructField("checked_at", TS),
    T.StructField("symbol", S), T.StructField("check_name", S),
    T.StructField("severity", S), T.StructField("affected_date", T.DateType()),
    T.StructField("detail", S),
])

WATCHLIST_ALERTS = T.StructType([T.StructField("uid", S), T.StructField("symbol", S),
                                 T.StructField("date", T.DateType()), T.StructField("alert", S)])

# Every state that a bar has had, one row each.
BAR_VERSIONS = T.StructType([
    T.StructField("symbol", S, False), T.StructField("date", T.DateType(), False), T.StructField("version", T.IntegerType(), False),
    T.StructField("asset_type", S), T.StructField("open", D), T.StructField("high", D), T.StructField("low", D),
    T.StructField("close", D), T.StructField("volume", D), T.StructField("known_from", TS),
    T.StructField("current", T.BooleanType(), False),
])

# Landed provider rows, as the fetchers write them.
STOCK_HISTORY = T.StructType([
    T.StructField("symbol", S), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", D), T.StructField("high", D), T.StructField("low", D),
    T.StructField("close", D), T.StructField("volume", D),
    T.StructField("seq", T.LongType()), T.StructField("fetched_at", TS),
])

CRYPTO_PAYLOADS = T.StructType([
    T.StructField("coin_id", S), T.StructField("payload", S),
    T.StructField("seq", T.LongType()), T.StructField("fetched_at", TS),
])

SYMBOL_SETTINGS = T.StructType([
    T.StructField("symbol", S), T.StructField("asset_type", S),
    T.StructField("list_pos", T.IntegerType()),
])

STEP_OUTCOMES = T.StructType([
    T.StructField("run_id", S), T.StructField("procedure_name", S),
    T.StructField("started_at", TS), T.StructField("finished_at", TS),
    T.StructField("rows_merged", T.LongType()), T.StructField("status", S),
    T.StructField("error_message", S), T.StructField("step", T.IntegerType()),
    T.StructField("raised", T.BooleanType()),
])

WATCHLIST_CHANGES = T.StructType([
    T.StructField("uid", S), T.StructField("action", S), T.StructField("symbol", S),
    T.StructField("seq", T.LongType()), T.StructField("ts", TS),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", TS),
    T.StructField("method", S), T.StructField("path", S), T.StructField("query", S),
    T.StructField("forwarded_for", S), T.StructField("peer_host", S),
    T.StructField("uid", S), T.StructField("user_agent", S),
])

STORED_TABLES = {
    "raw_prices": RAW_PRICES,
    "technical_indicators": TECHNICAL_INDICATORS,
    "procedure_audit_log": PROCEDURE_AUDIT_LOG,
    "data_quality_report": DATA_QUALITY_REPORT,
    "watchlist_alerts": WATCHLIST_ALERTS,
    "bar_versions": BAR_VERSIONS,
}

# Columns that must never be NULL in a stored table.
REQUIRED = {
    "raw_prices": ["symbol", "asset_type", "date"],
    "technical_indicators": ["symbol", "date"],
    "bar_versions": ["symbol", "date", "version", "current"],
    "procedure_audit_log": [],
    "data_quality_report": [],
}

INPUT_TABLES = {
    **STORED_TABLES,
    "stock_history": STOCK_HISTORY,
    "crypto_payloads": CRYPTO_PAYLOADS,
    "symbol_settings": SYMBOL_SETTINGS,
    "step_outcomes": STEP_OUTCOMES,
    "watchlist_changes": WATCHLIST_CHANGES,
    "api_requests": API_REQUESTS,
}

# The refresh steps in run order, with the names the audit table records.
REFRESH_STEPS = [
    (1, "sp_data_quality"),
    (2, "sp_moving_averages"),
    (3, "sp_rsi"),
    (4, "sp_macd"),
    (5, "sp_bollinger_bands"),
]
RUN_STEP_NAME = "sp_run_all"
