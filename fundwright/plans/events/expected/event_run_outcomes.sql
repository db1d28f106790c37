-- uses: emitted_events, trigger_run_events, run_history_merge
WITH first_runs AS (
    SELECT event_time, subject, logged_at AS triggered_at, run_id
    FROM trigger_run_events
    QUALIFY 1 = row_number() OVER (PARTITION BY event_time, subject ORDER BY logged_at, log_id))
SELECT event_time, subject, emitted_at, triggered_at, run_id, run_status, last_updated,
       if(run_status = 'Succeeded', (epoch_us(last_updated) - epoch_us(emitted_at)) / 1e6, NULL)
           AS seconds_to_success
FROM emitted_events
LEFT JOIN first_runs USING (event_time, subject)
LEFT JOIN run_history_merge USING (run_id)
