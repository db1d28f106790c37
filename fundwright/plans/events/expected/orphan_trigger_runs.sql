-- uses: emitted_events, trigger_run_events
SELECT DISTINCT log_id, run_id, trigger_time, event_time, subject,
       if(EXISTS (FROM emitted_events event
                  WHERE event.subject = run.subject
                    AND event.event_time = regexp_replace(run.event_time, '[+]00:00$', 'Z')),
          'time_format', 'no_event') AS reason
FROM trigger_run_events run ANTI JOIN emitted_events USING (event_time, subject)
WHERE reject_reason IS NULL
