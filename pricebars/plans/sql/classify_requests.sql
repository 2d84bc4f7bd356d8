-- Route, symbol and day range of each logged request.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests), c AS (
  SELECT request_id, method, path, query,
    CASE WHEN method = 'GET' AND regexp_matches(path, '^/api/prices/[^/]+$') THEN 'prices'
         WHEN method = 'GET' AND regexp_matches(path, '^/api/indicators/[^/]+$') THEN 'indicators'
         WHEN method = 'GET' AND regexp_matches(path, '^/api/indicators/[^/]+/latest$') THEN 'latest'
         WHEN method = 'GET' AND path = '/api/symbols' THEN 'symbols'
         WHEN method = 'GET' AND path = '/api/watchlist' THEN 'watchlist_get'
         WHEN method = 'POST' AND path = '/api/watchlist' THEN 'watchlist_add'
         WHEN method = 'DELETE' AND regexp_matches(path, '^/api/watchlist/[^/]+$') THEN 'watchlist_remove'
         WHEN method = 'GET' AND path = '/health' THEN 'health'
         ELSE 'other' END AS route,
    regexp_extract_all(coalesce(query, ''), '(?:^|&)days=([^&]*)', 1) AS vals
  FROM r
), d AS (
  SELECT *, CASE WHEN len(vals) > 0 THEN vals[-1] END AS raw FROM c
), x AS (
  SELECT *, CASE WHEN raw IS NULL THEN 90 WHEN regexp_matches(raw, '^[+-]?[0-9]+$') THEN TRY_CAST(raw AS INTEGER) END AS d0
  FROM d
)
SELECT request_id, route,
  CASE WHEN route IN ('prices', 'indicators', 'latest', 'watchlist_remove')
       THEN upper(regexp_extract(path, '^/api/(?:prices|indicators|watchlist)/([^/]+)', 1)) END AS symbol,
  CASE WHEN route IN ('prices', 'indicators') THEN d0 END AS days,
  CASE WHEN route IN ('prices', 'indicators') THEN coalesce(d0 BETWEEN 1 AND 1825, false) ELSE true END AS valid
FROM x
