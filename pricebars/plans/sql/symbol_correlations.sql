-- Correlation of returns over the spans that two symbols share.
WITH c AS (SELECT symbol, date, avg(close) AS close FROM raw_prices GROUP BY symbol, date HAVING avg(close) > 0),
r AS (
  SELECT symbol, lag(date) OVER w AS a, date AS b, close / lag(close) OVER w - 1 AS r FROM c
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS spans,
  CASE WHEN least(max(x.r) - min(x.r), max(y.r) - min(y.r)) >= 1e-9 THEN corr(x.r, y.r) END AS correlation
FROM r x JOIN r y ON x.a = y.a AND x.b = y.b AND x.symbol < y.symbol
GROUP BY ALL HAVING count(*) > 1
