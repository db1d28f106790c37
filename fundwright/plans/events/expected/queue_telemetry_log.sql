SELECT timezone('Europe/Berlin', logged_at)::DATE AS log_day,
       strftime(timezone('Europe/Berlin', logged_at), '%Y-%m-%d %H:%M:%S') AS time_generated,
       running_count, run_limit, active_messages,
       coalesce(running_count > run_limit, false) AS is_deferred
FROM workspace_logs
WHERE kind = 'telemetry'
