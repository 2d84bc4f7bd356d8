-- Last stored date and fetch length per configured entry, as of 2026-12-31.
WITH e AS (
  SELECT DISTINCT asset_type, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS entry FROM symbol_settings
), l AS (
  SELECT asset_type, entry, CASE WHEN asset_type = 'crypto' THEN upper(entry) ELSE entry END AS symbol
  FROM e WHERE entry <> ''
), m AS (SELECT symbol, max(date) AS last_date FROM raw_prices GROUP BY symbol)
SELECT l.asset_type, l.entry, l.symbol, m.last_date,
  CAST(coalesce(DATE '2026-12-31' - m.last_date, 365) AS BIGINT) AS lookback_days,
  coalesce(DATE '2026-12-31' - m.last_date, 365) > 0 AS needs_fetch
FROM l LEFT JOIN m USING (symbol)
