SELECT queue_name, count(DISTINCT message_id) FILTER (message_state = 'active') AS active_messages,
       count(DISTINCT message_id) FILTER (message_state = 'dead_letter') AS dead_letter_messages,
       min(enqueued_time) FILTER (message_state = 'active') AS oldest_active
FROM queue_messages
GROUP BY ALL
