-- uses: routed_messages
SELECT DISTINCT * EXCLUDE (message_state, enqueued_time)
FROM routed_messages
WHERE message_state = 'dead_letter'
