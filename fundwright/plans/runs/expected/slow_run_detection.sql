-- uses: run_history_merge
WITH runs AS (
    SELECT *, ln(duration_seconds) AS log_seconds, ended_at < '2024-10-30 00:00:00+00' AS is_past
    FROM run_history_merge
    WHERE run_status = 'Succeeded' AND job_name IS NOT NULL AND duration_seconds > 0),
norms AS (
    SELECT job_name, avg(log_seconds) AS centre, greatest(stddev_samp(log_seconds), 0.01) AS spread
    FROM runs
    WHERE is_past
    GROUP BY job_name
    HAVING count(*) >= 5)
SELECT run_id, job_name, duration_seconds, exp(centre) AS expected_seconds,
       (log_seconds - centre) / spread AS deviation, coalesce(deviation > 3, false) AS is_slow
FROM runs LEFT JOIN norms USING (job_name)
WHERE NOT is_past
