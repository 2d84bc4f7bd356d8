-- Price rows of the last 90 days with the same day's stored indicators.
WITH p AS (
  SELECT symbol, date, open, high, low, close, volume FROM raw_prices WHERE date >= DATE '2026-12-31' - 90
), i AS (
  SELECT * FROM technical_indicators WHERE date >= DATE '2026-12-31' - 90
), j AS (
  SELECT p.*, i.sma_20, i.sma_50, i.sma_200, i.ema_12, i.ema_26, i.rsi_14, i.macd, i.macd_signal,
    i.macd_histogram, i.bb_upper, i.bb_lower
  FROM p LEFT JOIN i ON i.symbol = p.symbol AND i.date = p.date
), last AS (
  SELECT symbol, max(close) FILTER (WHERE date = last_date) AS last_close
  FROM (SELECT symbol, date, close, max(date) OVER (PARTITION BY symbol) AS last_date FROM p) GROUP BY symbol
), rsi AS (
  SELECT symbol, bool_or(rsi_14 IS NOT NULL) AS has_rsi FROM j GROUP BY symbol
)
SELECT j.*, last.last_close, rsi.has_rsi
FROM j JOIN last USING (symbol) JOIN rsi USING (symbol)
