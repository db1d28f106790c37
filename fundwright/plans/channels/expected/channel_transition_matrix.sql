-- uses: broker_channel_history
SELECT *, moves / sum(moves) OVER (PARTITION BY month_end, previous_channel) AS move_share
FROM (SELECT last_day(start_date) AS month_end, previous_channel, channel,
             count(DISTINCT (policy_id, start_date)) AS moves, count(DISTINCT policy_id) AS policies
      FROM broker_channel_history
      WHERE previous_channel != channel
      GROUP BY ALL)
