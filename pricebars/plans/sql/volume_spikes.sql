-- Volume above ten times the exact mean of a full 20-row frame (row included).
WITH f AS (
  SELECT symbol, date, volume,
    count(volume) OVER w AS n,
    sum(CAST(volume AS DECIMAL(38,6))) OVER w AS s
  FROM raw_prices
  WINDOW w AS (PARTITION BY symbol ORDER BY date, ingested_at NULLS FIRST, close NULLS FIRST,
               open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST, asset_type NULLS FIRST
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, 'volume_spike' AS check_name, 'warning' AS severity, date AS affected_date,
  'volume=' || rtrim(rtrim(CAST(CAST(CAST(volume AS VARCHAR) AS DECIMAL(38,6)) AS VARCHAR), '0'), '.')
    || ', avg_20d=' || rtrim(rtrim(CAST(round(s / 20, 2) AS VARCHAR), '0'), '.') AS detail
FROM f
WHERE n = 20 AND s > 0 AND CAST(volume AS DECIMAL(38,6)) * 20 > s * 10
