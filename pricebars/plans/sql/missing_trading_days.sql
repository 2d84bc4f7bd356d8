-- Weekdays between each symbol's first and last bar with no bar.
WITH span AS (
  SELECT symbol, min(date) AS first_d, max(date) AS last_d FROM raw_prices GROUP BY symbol
), cal AS (
  SELECT symbol, CAST(d AS DATE) AS missing_date
  FROM span, LATERAL (SELECT unnest(generate_series(CAST(first_d AS TIMESTAMP), CAST(last_d AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
)
SELECT c.symbol, c.missing_date
FROM cal c
WHERE isodow(c.missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM raw_prices p WHERE p.symbol = c.symbol AND p.date = c.missing_date)
