-- Mean plus and minus two population standard deviations over 20 non-NULL closes.
WITH dc AS (
  SELECT symbol, date, avg(close) AS close FROM raw_prices GROUP BY symbol, date
  HAVING avg(close) IS NOT NULL
), b AS (
  SELECT symbol, date, avg(close) OVER w AS mu, stddev_pop(close) OVER w AS sd
  FROM dc WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, round(mu + 2.0 * sd, 4) + 0.0 AS bb_upper, round(mu - 2.0 * sd, 4) + 0.0 AS bb_lower
FROM b
