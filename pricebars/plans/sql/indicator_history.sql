-- Stored indicator rows of the last 90 days before 2026-12-31.
SELECT symbol, date, sma_20, sma_50, sma_200, ema_12, ema_26, rsi_14, macd, macd_signal,
  macd_histogram, bb_upper, bb_lower
FROM technical_indicators WHERE date >= DATE '2026-12-31' - 90
