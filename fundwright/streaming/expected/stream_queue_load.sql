SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) AS period_start, count(*) AS samples,
       count(*) FILTER (running_count > run_limit) AS deferred_samples,
       max(running_count) AS peak_running, avg(active_messages) AS mean_active_messages
FROM (SELECT DISTINCT * FROM workspace_logs WHERE kind = 'telemetry')
GROUP BY ALL
