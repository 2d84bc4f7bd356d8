-- Landed crypto documents that cannot be loaded, with the reason.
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
SELECT r.seq, d.coin_id, d.fetched_at, r.reason FROM rejected r JOIN d USING (seq)
