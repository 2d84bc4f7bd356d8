-- Final lists: a symbol is listed when its last change is an add; numbered by the
-- first add after its last remove.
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
)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY added) AS INTEGER) AS position, symbol FROM a
