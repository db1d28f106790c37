-- uses: run_states
SELECT run_id, job_name, run_status, logged_at AS last_updated,
       logged_at BETWEEN '2024-10-31 00:00:00+00' AND '2024-11-01 00:00:00+00' AS counted
FROM run_states
WHERE superseded_at IS NULL AND run_status IN ('Queued', 'InProgress')
