WITH samples AS (
    SELECT *, row_number() OVER (ORDER BY logged_at, log_id) AS place
    FROM (SELECT DISTINCT * FROM workspace_logs
          WHERE kind = 'telemetry' AND running_count IS NOT NULL AND run_limit IS NOT NULL))
SELECT arg_min(log_id, place) AS first_log_id, min(logged_at) AS started_at,
       max(logged_at) AS ended_at, count(*) AS samples, max(running_count) AS peak_running,
       max(active_messages) AS peak_active_messages
FROM (SELECT *, place - row_number() OVER (ORDER BY place) AS stretch
      FROM samples WHERE running_count > run_limit)
GROUP BY stretch
