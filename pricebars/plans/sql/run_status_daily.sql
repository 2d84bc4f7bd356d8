-- Per day of a run's first start: completed, failed and stopped runs.
WITH s AS (SELECT DISTINCT * FROM step_outcomes),
runs AS (SELECT run_id, CAST(min(started_at) AS DATE) AS day FROM s GROUP BY run_id),
fin AS (
  SELECT run_id, count(DISTINCT step) FILTER (WHERE status IS NOT NULL AND step BETWEEN 1 AND 5) AS n,
    bool_or(coalesce(raised, false)) FILTER (WHERE status IS NOT NULL) AS failed
  FROM s GROUP BY run_id
)
SELECT day, count(*) AS runs,
  count(*) FILTER (WHERE fin.n = 5 AND NOT coalesce(fin.failed, false)) AS succeeded,
  count(*) FILTER (WHERE fin.n = 5 AND coalesce(fin.failed, false)) AS failed,
  count(*) FILTER (WHERE fin.n < 5) AS stopped
FROM runs JOIN fin USING (run_id) GROUP BY day
