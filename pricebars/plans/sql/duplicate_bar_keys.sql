-- Keys stored more than once, with the spread of their closes.
SELECT symbol, date, count(*) AS rows, count(DISTINCT close) AS distinct_closes,
  min(close) AS min_close, max(close) AS max_close,
  count(DISTINCT (asset_type, open, high, low, close, volume, ingested_at)) = 1 AS identical
FROM raw_prices
GROUP BY symbol, date
HAVING count(*) > 1
