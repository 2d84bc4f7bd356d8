-- Configured symbols without bars, and stored symbols not configured.
WITH c AS (
  SELECT DISTINCT CASE WHEN asset_type = 'crypto' THEN upper(e) ELSE e END AS symbol
  FROM (SELECT asset_type, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS e FROM symbol_settings)
  WHERE e <> ''
), s AS (SELECT DISTINCT symbol FROM raw_prices)
SELECT symbol, 'not_stored' AS side FROM (SELECT symbol FROM c EXCEPT SELECT symbol FROM s)
UNION ALL
SELECT symbol, 'not_configured' AS side FROM (SELECT symbol FROM s EXCEPT SELECT symbol FROM c)
