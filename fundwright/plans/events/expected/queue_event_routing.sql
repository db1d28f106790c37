-- uses: routed_messages
SELECT * EXCLUDE (message_state, enqueued_time, dead_letter_reason)
FROM routed_messages
WHERE message_state = 'active'
