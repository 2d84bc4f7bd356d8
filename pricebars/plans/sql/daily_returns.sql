-- Close-to-close returns over non-NULL daily closes.
WITH dc AS (
  SELECT symbol, date, avg(close) AS close FROM raw_prices GROUP BY symbol, date HAVING avg(close) IS NOT NULL
), l AS (
  SELECT symbol, date, lag(date) OVER w AS prev_date, close, lag(close) OVER w AS prev_close
  FROM dc WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, prev_date, close, prev_close,
  CASE WHEN prev_close <> 0 THEN close / prev_close - 1.0 END AS ret
FROM l WHERE prev_date IS NOT NULL
