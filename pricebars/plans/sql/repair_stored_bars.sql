-- The latest load of each upper-case symbol and date; greatest values win a tie.
SELECT upper(symbol) AS symbol, asset_type, date, open, high, low, close, volume, ingested_at
FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY upper(symbol), date
  ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, open DESC NULLS LAST, asset_type DESC NULLS LAST) = 1
