SELECT first(message_id ORDER BY enqueued_time, message_id) AS first_message_id, queue_name,
       min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued,
       count(DISTINCT message_id) AS messages
FROM queue_messages
WHERE octet_length(body) > 0
GROUP BY queue_name, body
HAVING messages > 1
