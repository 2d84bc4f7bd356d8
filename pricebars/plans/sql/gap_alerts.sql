-- Runs of more than three calendar-consecutive missing weekdays.
WITH span AS (
  SELECT symbol, min(date) AS first_d, max(date) AS last_d FROM raw_prices GROUP BY symbol
), cal AS (
  SELECT symbol, CAST(d AS DATE) AS missing_date
  FROM span, LATERAL (SELECT unnest(generate_series(CAST(first_d AS TIMESTAMP), CAST(last_d AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
), missing AS (
  SELECT c.symbol, c.missing_date FROM cal c
  WHERE isodow(c.missing_date) <= 5
    AND NOT EXISTS (SELECT 1 FROM raw_prices p WHERE p.symbol = c.symbol AND p.date = c.missing_date)
), runs AS (
  SELECT symbol, min(missing_date) AS d_from, max(missing_date) AS d_to, count(*) AS n
  FROM (SELECT symbol, missing_date,
               missing_date - CAST(row_number() OVER (PARTITION BY symbol ORDER BY missing_date) AS INTEGER) AS island
        FROM missing)
  GROUP BY symbol, island
)
SELECT symbol, 'missing_date_gap' AS check_name, 'critical' AS severity, d_from AS affected_date,
  'Missing trading dates from ' || strftime(d_from, '%Y-%m-%d') || ' to ' || strftime(d_to, '%Y-%m-%d')
    || ' (' || CAST(n AS VARCHAR) || ' consecutive days)' AS detail
FROM runs WHERE n > 3
