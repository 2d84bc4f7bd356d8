-- Exact moving means: closes as integers of 1e-8, rounded half away from zero at 4 places.
WITH dc AS (
  SELECT symbol, date, avg(close) AS close FROM raw_prices GROUP BY symbol, date
), s AS (
  SELECT symbol, date,
    sum(CAST(round(close * 1e8) AS HUGEINT)) OVER w20 AS s20, count(close) OVER w20 AS n20,
    sum(CAST(round(close * 1e8) AS HUGEINT)) OVER w50 AS s50, count(close) OVER w50 AS n50,
    sum(CAST(round(close * 1e8) AS HUGEINT)) OVER w200 AS s200, count(close) OVER w200 AS n200
  FROM dc
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
  CASE WHEN n20 > 0 THEN sign(s20) * ((abs(s20) * 2 + n20 * 10000) // (n20 * 20000)) / 10000.0 END AS sma_20,
  CASE WHEN n50 > 0 THEN sign(s50) * ((abs(s50) * 2 + n50 * 10000) // (n50 * 20000)) / 10000.0 END AS sma_50,
  CASE WHEN n200 > 0 THEN sign(s200) * ((abs(s200) * 2 + n200 * 10000) // (n200 * 20000)) / 10000.0 END AS sma_200
FROM s
