-- uses: trace_events, trigger_run_events, event_triggers
SELECT event.event_time, trigger_time, event.event_type, event.subject,
       run.log_id IS NOT NULL AS passed
FROM trace_events event
LEFT JOIN trigger_run_events run
  ON run.event_time = event.event_time AND run.subject = event.subject
 AND run.logged_at BETWEEN '2024-10-29 23:30:00+00' AND '2024-10-30 23:30:00+00'
WHERE event.logged_at BETWEEN '2024-10-29 23:30:00+00' AND '2024-10-30 23:30:00+00'
  AND event.subject IN (SELECT subject FROM event_triggers)
