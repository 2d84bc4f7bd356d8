-- Landed stock rows as bars: local date, prices at 6 places, NaN as NULL.
SELECT symbol, 'stock' AS asset_type, CAST(ts AS DATE) AS date,
  round(CASE WHEN isfinite(open) THEN open END, 6) + 0.0 AS open,
  round(CASE WHEN isfinite(high) THEN high END, 6) + 0.0 AS high,
  round(CASE WHEN isfinite(low) THEN low END, 6) + 0.0 AS low,
  round(CASE WHEN isfinite(close) THEN close END, 6) + 0.0 AS close,
  CASE WHEN isfinite(volume) THEN volume END AS volume,
  TIMESTAMPTZ '2026-12-31 18:00:00+00' AS ingested_at, seq
FROM stock_history
