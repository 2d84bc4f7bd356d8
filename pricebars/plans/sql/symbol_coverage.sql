-- Per symbol: type, span, rows, dates, missing weekdays and NULL closes.
WITH span AS (
  SELECT symbol, min(date) AS first_d, max(date) AS last_d FROM raw_prices GROUP BY symbol
), cal AS (
  SELECT symbol, CAST(d AS DATE) AS missing_date
  FROM span, LATERAL (SELECT unnest(generate_series(CAST(first_d AS TIMESTAMP), CAST(last_d AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
), missing AS (
  SELECT c.symbol, count(*) AS n FROM cal c
  WHERE isodow(c.missing_date) <= 5
    AND NOT EXISTS (SELECT 1 FROM raw_prices p WHERE p.symbol = c.symbol AND p.date = c.missing_date)
  GROUP BY c.symbol
)
SELECT p.symbol, max(asset_type) AS asset_type, min(date) AS first_date, max(date) AS last_date,
  count(*) AS bar_rows, count(DISTINCT date) AS dates, coalesce(any_value(m.n), 0) AS missing_weekdays,
  count(*) FILTER (WHERE close IS NULL) AS null_closes
FROM raw_prices p LEFT JOIN missing m ON m.symbol = p.symbol
GROUP BY p.symbol
