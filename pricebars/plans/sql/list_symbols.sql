-- Distinct stored (symbol, type) pairs, numbered by type then symbol.
SELECT CAST(row_number() OVER (ORDER BY asset_type COLLATE "C", symbol COLLATE "C") AS INTEGER) AS ord, symbol, asset_type
FROM (SELECT DISTINCT symbol, asset_type FROM raw_prices)
