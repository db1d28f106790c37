-- Each status log with the instants at which the next one replaces it and at which it goes stale.
SELECT *, lead(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at, log_id) AS superseded_at,
       logged_at + INTERVAL 24 HOUR + INTERVAL 1 MICROSECOND AS stale_at
FROM (SELECT DISTINCT * FROM workspace_logs WHERE kind = 'run' AND run_id IS NOT NULL)
