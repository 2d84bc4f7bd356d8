-- Users listing each symbol.
WITH c AS (
  SELECT uid, action, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, seq
  FROM watchlist_changes WHERE action IN ('add', 'remove')
), k AS (
  SELECT uid, symbol, arg_max(action, seq) AS last_action FROM c WHERE symbol <> '' GROUP BY uid, symbol
)
SELECT symbol, count(DISTINCT uid) AS watchers FROM k WHERE last_action = 'add' GROUP BY symbol
