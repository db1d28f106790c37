SELECT DISTINCT log_id, timezone('UTC', logged_at)::DATE AS log_day, logged_at, run_id, retry_of,
       job_name, run_status, message
FROM workspace_logs
WHERE kind = 'run'
