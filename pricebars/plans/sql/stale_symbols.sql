-- Symbols whose newest bar is more than two calendar days before 2026-12-31.
SELECT symbol, 'stale_data' AS check_name, 'critical' AS severity, latest AS affected_date,
  'Latest row is ' || CAST(DATE '2026-12-31' - latest AS VARCHAR) || ' days behind current_date' AS detail
FROM (SELECT symbol, max(date) AS latest FROM raw_prices GROUP BY symbol)
WHERE DATE '2026-12-31' - latest > 2
