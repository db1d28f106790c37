-- uses: broker_channel_history
SELECT policy_id, broker_id, consultant_id, start_date AS transfer_date, channel, previous_channel
FROM broker_channel_history
WHERE previous_channel = 'Tied' AND channel != 'Tied'
