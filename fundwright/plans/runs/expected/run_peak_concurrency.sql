-- uses: run_states
WITH runs AS (
    SELECT run_id, min(logged_at) FILTER (run_status = 'InProgress') AS since,
           max(logged_at) FILTER (run_status IN ('Succeeded', 'Failed', 'Cancelled')) AS until
    FROM run_states
    GROUP BY run_id
    HAVING until > since),
starts AS (
    SELECT run.run_id, run.since, count(*) AS executing
    FROM runs run JOIN runs other ON other.since <= run.since AND run.since < other.until
    GROUP BY ALL)
SELECT timezone('UTC', since)::DATE AS log_day, count(*) AS runs_started,
       max(executing) AS peak_runs, first(since ORDER BY executing DESC, since) AS peak_at
FROM starts
GROUP BY ALL
