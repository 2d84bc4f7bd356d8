-- Configured entries cleaned, de-duplicated, stocks first.
WITH c AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, asset_type FROM symbol_settings
)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN asset_type = 'stock' THEN 0 ELSE 1 END, asset_type COLLATE "C", symbol COLLATE "C") AS INTEGER) AS ord,
  symbol, asset_type
FROM c WHERE symbol <> ''
