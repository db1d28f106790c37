WITH lines AS (
    SELECT log_id, logged_at, replace(regexp_extract(message, '(?s)[{].*'), '''', '"') AS text
    FROM workspace_logs
    WHERE kind = 'trace' AND message ILIKE 'triggering new event%'),
judged AS (
    SELECT *, CASE WHEN event IS NULL THEN 'unreadable'
                   WHEN json_type(event, ['eventTime', 'eventType', 'subject'])
                        IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR'] THEN 'missing_field'
              END AS reject_reason,
           if(reject_reason IS NULL, event, NULL) AS kept
    FROM (SELECT *, if(json_valid(text), text, NULL) AS event FROM lines))
SELECT log_id, logged_at, kept ->> 'eventTime' AS event_time, kept ->> 'eventType' AS event_type,
       kept ->> 'subject' AS subject, reject_reason
FROM judged
