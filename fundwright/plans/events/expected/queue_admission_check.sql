-- uses: run_states
WITH arrivals AS (
    SELECT DISTINCT message_id, enqueued_time FROM queue_messages WHERE message_state = 'active'),
loads AS (
    SELECT message_id, enqueued_time, count(run_id) AS running_runs
    FROM arrivals
    LEFT JOIN (FROM run_states WHERE run_status IN ('Queued', 'InProgress'))
      ON enqueued_time >= logged_at AND enqueued_time < least(superseded_at, stale_at)
    GROUP BY ALL),
limits AS (
    SELECT logged_at, arg_max(run_limit, log_id) AS run_limit
    FROM workspace_logs
    WHERE kind = 'telemetry' AND run_limit IS NOT NULL
    GROUP BY ALL)
SELECT loads.*, run_limit, coalesce(running_runs > run_limit, false) AS is_deferred
FROM loads ASOF LEFT JOIN limits ON enqueued_time >= logged_at
