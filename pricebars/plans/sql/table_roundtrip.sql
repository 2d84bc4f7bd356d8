-- The bar table as stored.
SELECT symbol, asset_type, date, open, high, low, close, volume, ingested_at FROM raw_prices
