-- One close per (symbol, date): the mean of the key's non-NULL closes.
SELECT symbol, date, avg(close) AS close
FROM raw_prices
GROUP BY symbol, date
