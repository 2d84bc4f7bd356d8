-- Trend at each symbol's last bar, from exact SMA 20 and 50 over daily closes.
WITH dc AS (
  SELECT symbol, date, avg(close) AS close FROM raw_prices GROUP BY symbol, date
), s AS (
  SELECT symbol, date, close,
    sum(CAST(round(close * 1e8) AS HUGEINT)) OVER w20 AS s20, count(close) OVER w20 AS n20,
    sum(CAST(round(close * 1e8) AS HUGEINT)) OVER w50 AS s50, count(close) OVER w50 AS n50,
    row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS back
  FROM dc
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), t AS (
  SELECT symbol, date, close,
    CASE WHEN n20 > 0 THEN sign(s20) * ((abs(s20) * 2 + n20 * 10000) // (n20 * 20000)) / 10000.0 END AS sma_20,
    CASE WHEN n50 > 0 THEN sign(s50) * ((abs(s50) * 2 + n50 * 10000) // (n50 * 20000)) / 10000.0 END AS sma_50
  FROM s WHERE back = 1
)
SELECT symbol, date, close, sma_20, sma_50,
  CASE WHEN close > sma_20 AND sma_20 > sma_50 THEN 'bullish'
       WHEN close < sma_20 AND sma_20 < sma_50 THEN 'bearish' ELSE 'neutral' END AS trend_signal
FROM t
