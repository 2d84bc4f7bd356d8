-- Weekly and monthly bars of the repaired daily ones.
WITH bars AS (
SELECT upper(symbol) AS symbol, asset_type, date, open, high, low, close, volume, ingested_at
FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY upper(symbol), date
  ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, open DESC NULLS LAST, asset_type DESC NULLS LAST) = 1
)
SELECT symbol, period, CAST(date_trunc(period, date) AS DATE) AS start,
  arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume, count(*) AS days
FROM bars, (VALUES ('week'), ('month')) p(period) GROUP BY ALL
