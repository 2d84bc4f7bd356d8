-- The latest snapshot of OUFEL (at most one row).
WITH newest AS (SELECT symbol, max(date) AS date FROM technical_indicators WHERE symbol = 'OUFEL' GROUP BY symbol)
SELECT i.symbol, i.date, p.asset_type, p.close AS latest_close, p.volume AS latest_volume,
  i.sma_20, i.sma_50, i.sma_200, i.ema_12, i.ema_26, i.rsi_14, i.macd, i.macd_signal,
  i.macd_histogram, i.bb_upper, i.bb_lower,
  CASE WHEN p.close > i.sma_20 AND i.sma_20 > i.sma_50 THEN 'bullish'
       WHEN p.close < i.sma_20 AND i.sma_20 < i.sma_50 THEN 'bearish' ELSE 'neutral' END AS trend_signal,
  i.calculated_at
FROM technical_indicators i
JOIN newest n ON n.symbol = i.symbol AND n.date = i.date
JOIN raw_prices p ON p.symbol = i.symbol AND p.date = i.date
LIMIT 1
