-- Growth of listed symbols from the last price before each chart range to the newest price, as of 2026-12-31.
WITH c AS (
  SELECT uid, action, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, seq
  FROM watchlist_changes WHERE action IN ('add', 'remove')
), k AS (
  SELECT uid, symbol, max(seq) FILTER (WHERE action = 'remove') AS last_remove,
    arg_max(action, seq) AS last_action
  FROM c WHERE symbol <> '' GROUP BY uid, symbol
), a AS (
  SELECT c.uid, c.symbol, min(c.seq) AS added
  FROM c JOIN k ON k.uid = c.uid AND k.symbol = c.symbol
  WHERE k.last_action = 'add' AND c.action = 'add' AND (k.last_remove IS NULL OR c.seq > k.last_remove)
  GROUP BY c.uid, c.symbol
), listed AS (SELECT DISTINCT uid, symbol FROM a),
closes AS (
  SELECT symbol, date, avg(close) AS close FROM raw_prices WHERE date <= DATE '2026-12-31' GROUP BY ALL HAVING avg(close) > 0
), ends AS (
  SELECT symbol, days, arg_max(close, date) AS last, max(date) AS last_date,
    arg_max(close, date) FILTER (WHERE date <= DATE '2026-12-31' - days) AS first,
    max(date) FILTER (WHERE date <= DATE '2026-12-31' - days) AS first_date
  FROM closes, (VALUES (30), (90), (180), (365)) r(days) GROUP BY symbol, days
), growth AS (SELECT symbol, days, last / first AS g FROM ends WHERE first_date < last_date)
SELECT uid, days, any_value(n) AS listed, count(*) AS counted, avg(g) AS mean_growth, min(g) AS worst_growth, max(g) AS best_growth
FROM listed JOIN growth USING (symbol) JOIN (SELECT uid, count(*) AS n FROM listed GROUP BY uid) USING (uid)
GROUP BY uid, days
