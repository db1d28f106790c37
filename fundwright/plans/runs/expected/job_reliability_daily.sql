-- uses: run_history_merge
WITH finals AS (
    SELECT timezone('UTC', logged_at)::DATE AS log_day, state.job_name, state.run_status,
           if(state.run_status = 'Failed', split(message, chr(10))[1], NULL) AS first_line,
           (epoch_us(logged_at) - epoch_us(started_at)) / 1e6 AS elapsed
    FROM run_states state JOIN run_history_merge USING (run_id)
    WHERE superseded_at IS NULL)
SELECT log_day, job_name, count(*) AS runs, count(*) FILTER (run_status = 'Succeeded') AS succeeded,
       count(*) FILTER (run_status = 'Failed') AS failed,
       count(*) FILTER (run_status = 'Cancelled') AS cancelled,
       avg(elapsed) FILTER (run_status = 'Succeeded') AS mean_seconds,
       any_value(first_line ORDER BY occurrences DESC, first_line) AS top_error
FROM (SELECT *, count(*) OVER (PARTITION BY log_day, job_name, first_line) AS occurrences
      FROM finals)
GROUP BY ALL
