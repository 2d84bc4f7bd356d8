-- Symbols whose newest indicator date is missing or older than their newest bar.
WITH b AS (SELECT symbol, max(date) AS last_bar FROM raw_prices GROUP BY symbol),
     i AS (SELECT symbol, max(date) AS last_indicator FROM technical_indicators GROUP BY symbol)
SELECT b.symbol, b.last_bar, i.last_indicator, CAST(b.last_bar - i.last_indicator AS INTEGER) AS lag_days
FROM b LEFT JOIN i USING (symbol)
WHERE i.last_indicator IS NULL OR i.last_indicator < b.last_bar
