SELECT DISTINCT message_id, queue_name, enqueued_time, dead_letter_reason,
       if(json_type(event, 'subject') = 'VARCHAR', event ->> 'subject', NULL) AS subject,
       subject IS NOT NULL AS readable
FROM (SELECT *, try(decode(body)) AS text, if(json_valid(text), text, NULL) AS event
      FROM queue_messages)
WHERE message_state = 'dead_letter'
