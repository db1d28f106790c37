-- uses: channel_transfer_report
WITH per_specialist AS (SELECT DISTINCT * EXCLUDE (channel_split) FROM channel_transfer_report),
once AS (SELECT DISTINCT * REPLACE (NULL::BIGINT AS investment_specialist_id) FROM per_specialist),
grains AS (
    SELECT 'specialist' AS grain, * FROM per_specialist
    UNION ALL SELECT 'channel', * FROM once
    UNION ALL SELECT 'total', * REPLACE (NULL AS channel) FROM once)
SELECT grain, channel, investment_specialist_id, count(DISTINCT policy_id) AS policies,
       sum(flows_prior_transfer)::DECIMAL(28,2) AS flows_prior_transfer,
       sum(flows_post_transfer)::DECIMAL(28,2) AS flows_post_transfer,
       sum(final_mm) AS final_mm, sum(final_tp) AS final_tp
FROM grains
GROUP BY ALL
