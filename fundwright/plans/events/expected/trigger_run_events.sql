WITH runs AS (
    SELECT log_id, logged_at, run_id,
           if(json_valid(trigger_parameters), trigger_parameters, NULL) AS envelope,
           if(json_type(envelope, 'EventPayload') = 'VARCHAR', envelope ->> 'EventPayload', NULL)
               AS text,
           if(json_valid(text), text, NULL) AS event
    FROM workspace_logs
    WHERE kind = 'trigger_run' AND trigger_type = 'CustomEventsTrigger'),
judged AS (
    SELECT *, CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                   WHEN json_type(envelope, 'TriggerTime') IS DISTINCT FROM 'VARCHAR'
                     OR json_type(event, ['eventTime', 'eventType', 'subject'])
                        IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR'] THEN 'missing_field'
              END AS reject_reason,
           if(reject_reason IS NULL, event, NULL) AS kept
    FROM runs)
SELECT log_id, logged_at, run_id,
       if(reject_reason IS NULL, envelope ->> 'TriggerTime', NULL) AS trigger_time,
       kept ->> 'eventTime' AS event_time, kept ->> 'eventType' AS event_type,
       kept ->> 'subject' AS subject, reject_reason
FROM judged
