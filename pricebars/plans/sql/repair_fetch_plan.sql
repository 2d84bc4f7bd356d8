-- Missing weekdays and broken bars of configured symbols, as of 2026-12-31.
WITH e AS (
  SELECT DISTINCT asset_type, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS entry FROM symbol_settings
), l AS (
  SELECT asset_type, entry, CASE WHEN asset_type = 'crypto' THEN upper(entry) ELSE entry END AS symbol FROM e WHERE entry <> ''
), span AS (SELECT symbol, min(date) AS a, max(date) AS b FROM raw_prices GROUP BY symbol),
days AS (SELECT symbol, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM span),
damage AS (
  SELECT symbol, date, 'missing' AS kind FROM days ANTI JOIN raw_prices USING (symbol, date) WHERE isodow(date) <= 5
  UNION SELECT symbol, date, 'broken' FROM raw_prices WHERE close IS NULL OR close <= 0 OR high < low OR close > high * 1.5
)
SELECT asset_type, entry, symbol, count(*) FILTER (WHERE kind = 'missing') AS missing,
  count(*) FILTER (WHERE kind = 'broken') AS broken, min(date) AS first_date, CAST(DATE '2026-12-31' - min(date) AS BIGINT) AS lookback_days
FROM l JOIN damage USING (symbol) GROUP BY ALL
