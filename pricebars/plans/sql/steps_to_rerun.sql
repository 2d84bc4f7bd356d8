-- Steps each run must run again: missing, unfinished or failed.
WITH s AS (SELECT DISTINCT * FROM step_outcomes),
names AS (
  SELECT * FROM (VALUES (1, 'sp_data_quality'), (2, 'sp_moving_averages'), (3, 'sp_rsi'),
                        (4, 'sp_macd'), (5, 'sp_bollinger_bands')) AS t(step, procedure_name)
), grid AS (
  SELECT r.run_id, n.step, n.procedure_name FROM (SELECT DISTINCT run_id FROM s) r, names n
), st AS (
  SELECT run_id, step, bool_or(coalesce(status = 'success', false)) AS ok,
    bool_or(coalesce(status = 'error', false)) AS err
  FROM s GROUP BY run_id, step
)
SELECT g.run_id, CAST(g.step AS INTEGER) AS step, g.procedure_name,
  CASE WHEN st.ok IS NULL THEN 'missing' WHEN st.err THEN 'error' ELSE 'unfinished' END AS reason
FROM grid g LEFT JOIN st ON st.run_id = g.run_id AND st.step = g.step
WHERE st.ok IS NULL OR NOT st.ok
