-- uses: trace_events, trigger_run_events, event_triggers
SELECT DISTINCT event.log_id AS event_log_id, run.log_id AS run_log_id, event.event_time,
       trigger_time, event.event_type, event.subject, run.log_id IS NOT NULL AS passed
FROM trace_events event
LEFT JOIN trigger_run_events run
  ON run.event_time = event.event_time AND run.subject = event.subject
 AND epoch_us(run.logged_at) BETWEEN epoch_us(event.logged_at) - 86400000000
                                 AND epoch_us(event.logged_at) + 86400000000
WHERE event.subject IN (SELECT subject FROM event_triggers)
