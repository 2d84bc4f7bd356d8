-- Stays on watchlists: a change counts if it turns the one before it (per user and symbol) around.
WITH c AS (
  SELECT DISTINCT uid, action, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, seq, ts
  FROM watchlist_changes WHERE action IN ('add', 'remove')
), t AS (
  SELECT *, lag(action, 1, 'remove') OVER (PARTITION BY uid, symbol ORDER BY seq) AS before FROM c WHERE symbol <> ''
), s AS (
  SELECT *, lead(seq) OVER w AS to_seq, lead(ts) OVER w AS to_ts FROM t WHERE action <> before
  WINDOW w AS (PARTITION BY uid, symbol ORDER BY seq)
)
SELECT uid, symbol, seq AS from_seq, ts AS from_ts, to_seq, to_ts FROM s WHERE action = 'add'
