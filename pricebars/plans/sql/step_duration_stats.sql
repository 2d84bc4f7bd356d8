-- Per step: runs, outcomes, durations and rows merged by successes.
WITH s AS (SELECT DISTINCT * FROM step_outcomes WHERE status IS NOT NULL)
SELECT procedure_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'success') AS successes,
  count(*) FILTER (WHERE status = 'error') AS errors,
  avg(date_sub('millisecond', started_at, finished_at)) / 1000.0 AS mean_seconds,
  max(date_sub('millisecond', started_at, finished_at) / 1000.0) AS max_seconds,
  CAST(sum(rows_merged) FILTER (WHERE status = 'success') AS BIGINT) AS total_rows_merged
FROM s GROUP BY procedure_name
