-- uses: queue_event_routing, event_triggers
WITH routes AS (SELECT subject FROM lookups WHERE kind = 'route'),
subjects AS (
    SELECT subject FROM routes
    UNION SELECT subject FROM event_triggers
    UNION SELECT subject FROM queue_event_routing)
SELECT *, waiting_messages > 0 AND started_count = 0 AS unheard
FROM (SELECT subject,
             (SELECT count(*) FROM routes WHERE subject = s.subject) AS route_count,
             (SELECT count(*) FROM event_triggers WHERE subject = s.subject) AS trigger_count,
             (SELECT count(*) FROM event_triggers
              WHERE subject = s.subject AND runtime_state = 'Started') AS started_count,
             (SELECT count(DISTINCT message_id) FROM queue_event_routing
              WHERE subject = s.subject) AS waiting_messages
      FROM subjects s
      WHERE subject != '')
