-- uses: trace_events
SELECT event_time, subject, min(logged_at) AS emitted_at
FROM trace_events
WHERE reject_reason IS NULL
GROUP BY ALL
