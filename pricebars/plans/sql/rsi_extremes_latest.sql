-- Latest snapshots with RSI above 70 or below 30.
WITH newest AS (SELECT symbol, max(date) AS date FROM technical_indicators GROUP BY symbol)
SELECT i.symbol, i.date, i.rsi_14, p.close AS latest_close,
  CASE WHEN i.rsi_14 > 70 THEN 'overbought' ELSE 'oversold' END AS zone
FROM technical_indicators i
JOIN newest n ON n.symbol = i.symbol AND n.date = i.date
JOIN raw_prices p ON p.symbol = i.symbol AND p.date = i.date
WHERE i.rsi_14 > 70 OR i.rsi_14 < 30
