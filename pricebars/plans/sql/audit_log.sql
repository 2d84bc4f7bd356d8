-- Finished steps plus one summary row per run whose five steps finished.
WITH s AS (SELECT DISTINCT * FROM step_outcomes),
done AS (
  SELECT run_id, procedure_name, started_at, finished_at,
    date_sub('millisecond', started_at, finished_at) / 1000.0 AS duration_seconds,
    CASE WHEN status = 'error' THEN NULL ELSE rows_merged END AS rows_merged,
    status, error_message, step, raised
  FROM s WHERE status IS NOT NULL
), runs AS (
  SELECT run_id, min(started_at) AS started_at, max(finished_at) AS finished_at,
    count(DISTINCT step) FILTER (WHERE step BETWEEN 1 AND 5) AS n,
    string_agg(procedure_name, ', ' ORDER BY step) FILTER (WHERE raised) AS failed
  FROM done GROUP BY run_id
)
SELECT run_id, procedure_name, started_at, finished_at, duration_seconds, rows_merged, status, error_message
FROM done
UNION ALL
SELECT run_id, 'sp_run_all', started_at, finished_at,
  date_sub('millisecond', started_at, finished_at) / 1000.0, NULL,
  CASE WHEN failed IS NULL THEN 'success' ELSE 'error' END,
  CASE WHEN failed IS NULL THEN NULL ELSE 'Failed child procedures: ' || failed END
FROM runs WHERE n = 5
