-- Cutler's RSI over non-NULL daily closes, 14 changes, 2 places.
WITH dc AS (
  SELECT symbol, date, avg(close) AS close FROM raw_prices GROUP BY symbol, date
  HAVING avg(close) IS NOT NULL
), c AS (
  SELECT symbol, date, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS chg FROM dc
), g AS (
  SELECT symbol, date, chg,
    avg(CASE WHEN chg IS NOT NULL THEN greatest(chg, 0.0) END) OVER w AS g,
    avg(CASE WHEN chg IS NOT NULL THEN greatest(-chg, 0.0) END) OVER w AS l
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
  CASE WHEN chg IS NULL THEN NULL WHEN l = 0 THEN 100.0 ELSE round(100.0 - 100.0 / (1.0 + g / l), 2) + 0.0 END AS rsi_14
FROM g
