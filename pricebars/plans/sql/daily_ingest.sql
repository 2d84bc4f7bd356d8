-- The bar table after loading the landed batch.
WITH d AS (
  SELECT DISTINCT ON (seq) coin_id, seq, fetched_at, payload, json_valid(payload) AS ok FROM crypto_payloads
), p AS (
  SELECT d.seq, i + 1 AS pos, json_extract(d.payload, '$.prices[' || i || ']') AS e
  FROM d, range(CAST(coalesce(json_array_length(d.payload, '$.prices'), 0) AS BIGINT)) t(i) WHERE d.ok
), v AS (
  SELECT d.seq, i + 1 AS pos, json_extract(d.payload, '$.total_volumes[' || i || ']') AS e
  FROM d, range(CAST(coalesce(json_array_length(d.payload, '$.total_volumes'), 0) AS BIGINT)) t(i) WHERE d.ok
), pp AS (
  SELECT seq, pos, json_type(e) = 'ARRAY' AND json_array_length(e) = 2 AS is_pair,
    coalesce(json_type(e, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) AS ms_ok,
    coalesce(json_type(e, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) AS value_ok,
    CAST(json_extract(e, '$[0]') AS DOUBLE) AS ms, CAST(json_extract(e, '$[1]') AS DOUBLE) AS value
  FROM p
), vv AS (
  SELECT seq, pos, json_type(e) = 'ARRAY' AND json_array_length(e) = 2 AS is_pair,
    coalesce(json_type(e, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) AS ms_ok,
    coalesce(json_type(e, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) AS value_ok,
    CAST(json_extract(e, '$[0]') AS DOUBLE) AS ms, TRY_CAST(json_extract(e, '$[1]') AS DOUBLE) AS value
  FROM v
), vm AS (
  SELECT seq, ms, arg_max(value, pos) AS volume, arg_max(value_ok, pos) AS volume_ok
  FROM vv WHERE is_pair AND ms_ok GROUP BY seq, ms
), m AS (
  SELECT pp.*, vm.volume, vm.volume_ok, vm.ms IS NOT NULL AS matched
  FROM pp LEFT JOIN vm ON vm.seq = pp.seq AND vm.ms = pp.ms AND pp.ms_ok
), rejected AS (
  SELECT seq, 'invalid_json' AS reason FROM d WHERE NOT ok
  UNION ALL
  SELECT seq, 'bad_point' FROM (
    SELECT seq FROM m WHERE NOT is_pair OR NOT ms_ok OR NOT value_ok OR (matched AND NOT coalesce(volume_ok, false))
    UNION SELECT seq FROM vv WHERE NOT is_pair)
)
, stocks AS (
  SELECT symbol, 'stock' AS asset_type, CAST(ts AS DATE) AS date,
    round(CASE WHEN isfinite(open) THEN open END, 6) + 0.0 AS open,
    round(CASE WHEN isfinite(high) THEN high END, 6) + 0.0 AS high,
    round(CASE WHEN isfinite(low) THEN low END, 6) + 0.0 AS low,
    round(CASE WHEN isfinite(close) THEN close END, 6) + 0.0 AS close,
    CASE WHEN isfinite(volume) THEN volume END AS volume,
    TIMESTAMPTZ '2026-12-31 18:00:00+00' AS ingested_at, 0 AS src, seq, 0 AS pos
  FROM stock_history
), coins AS (
  SELECT upper(d.coin_id) AS symbol, 'crypto' AS asset_type,
    CAST(to_timestamp(floor(m.ms / 86400000) * 86400) AS DATE) AS date,
    round(m.value, 6) + 0.0 AS open, round(m.value, 6) + 0.0 AS high, round(m.value, 6) + 0.0 AS low,
    round(m.value, 6) + 0.0 AS close, coalesce(round(m.volume, 2) + 0.0, 0.0) AS volume,
    TIMESTAMPTZ '2026-12-31 18:00:00+00' AS ingested_at, 1 AS src, m.seq, m.pos
  FROM m JOIN d USING (seq) WHERE m.seq NOT IN (SELECT seq FROM rejected)
), batch AS (
  SELECT symbol, asset_type, date, open, high, low, close, volume, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY src DESC, seq DESC, pos DESC) AS rn
    FROM (SELECT * FROM stocks UNION ALL SELECT * FROM coins)) WHERE rn = 1
)
SELECT t.symbol, CASE WHEN b.symbol IS NULL THEN t.asset_type ELSE b.asset_type END AS asset_type, t.date,
  CASE WHEN b.symbol IS NULL THEN t.open ELSE b.open END AS open,
  CASE WHEN b.symbol IS NULL THEN t.high ELSE b.high END AS high,
  CASE WHEN b.symbol IS NULL THEN t.low ELSE b.low END AS low,
  CASE WHEN b.symbol IS NULL THEN t.close ELSE b.close END AS close,
  CASE WHEN b.symbol IS NULL THEN t.volume ELSE b.volume END AS volume, t.ingested_at
FROM raw_prices t LEFT JOIN batch b ON b.symbol = t.symbol AND b.date = t.date
UNION ALL
SELECT b.* FROM batch b WHERE NOT EXISTS (SELECT 1 FROM raw_prices t WHERE t.symbol = b.symbol AND t.date = b.date)
