-- The five stored symbols most like those on each user's list.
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
), listed AS (
  SELECT DISTINCT uid, symbol FROM a WHERE symbol IN (SELECT symbol FROM raw_prices)
), n AS (SELECT symbol, count(*) AS n FROM listed GROUP BY symbol),
alike AS (
  SELECT s.symbol AS s, t.symbol AS t, count(*) / sqrt(any_value(ns.n) * any_value(nt.n)) AS likeness
  FROM listed s JOIN listed t ON s.uid = t.uid AND s.symbol <> t.symbol
  JOIN n ns ON ns.symbol = s.symbol JOIN n nt ON nt.symbol = t.symbol GROUP BY ALL
), scores AS (
  SELECT uid, t AS symbol, round(round(sum(likeness), 12), 6) AS score FROM listed JOIN alike ON s = symbol GROUP BY uid, t
), ranked AS (
  SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, symbol) AS INTEGER) AS rank, symbol, score
  FROM scores ANTI JOIN listed USING (uid, symbol) WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 5
