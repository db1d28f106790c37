-- uses: run_states
SELECT *, if(run_status IN ('Succeeded', 'Failed', 'Cancelled'), last_updated, NULL) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM (SELECT run_id,
             any_value(job_name ORDER BY logged_at DESC, log_id DESC) AS job_name,
             any_value(retry_of ORDER BY logged_at DESC, log_id DESC) AS retry_of,
             last(run_status ORDER BY logged_at, log_id) AS run_status,
             max(logged_at) AS last_updated,
             min(logged_at) FILTER (run_status = 'Queued') AS queued_at,
             min(logged_at) FILTER (run_status = 'InProgress') AS started_at
      FROM run_states
      GROUP BY run_id)
