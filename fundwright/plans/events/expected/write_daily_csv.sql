-- uses: trace_events, trigger_run_events, event_triggers
WITH reports (day, as_of) AS (
    VALUES (DATE '2024-10-30', TIMESTAMPTZ '2024-10-29 23:30:00+00'),
           (DATE '2024-10-31', TIMESTAMPTZ '2024-10-30 23:30:00+00')),
events AS (FROM trace_events JOIN reports ON logged_at BETWEEN as_of - INTERVAL 24 HOUR AND as_of),
runs AS (
    FROM trigger_run_events JOIN reports ON logged_at BETWEEN as_of - INTERVAL 24 HOUR AND as_of)
SELECT event_time AS eventTime, trigger_time AS triggerTime, events.event_type AS eventType,
       subject, runs.log_id IS NOT NULL AS Passed, day
FROM events LEFT JOIN runs USING (day, event_time, subject)
WHERE subject IN (SELECT subject FROM event_triggers)
