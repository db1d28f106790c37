-- uses: quarterly_transfer_flows, specialist_coverage
WITH daily AS (
    SELECT month_end_date, policy_id, product_id, effective_date AS withdrawal_date,
           sum(gross_amount) AS withdrawn
    FROM monthly_tx
    JOIN quarterly_look_backs ON effective_date BETWEEN back_9 AND month_end_date
    WHERE contribution_type = 'W'
    GROUP BY ALL),
earliest AS (
    FROM daily
    QUALIFY 1 = row_number() OVER (PARTITION BY month_end_date, policy_id
                                   ORDER BY withdrawal_date, product_id NULLS FIRST)),
inflows AS (
    SELECT month_end_date, policy_id, sum(gross_amount) AS total,
           sum(gross_amount) FILTER (manco_type = 'MM') AS mm,
           sum(gross_amount) FILTER (manco_type = 'TP') AS tp
    FROM monthly_tx
    JOIN quarterly_look_backs ON effective_date BETWEEN back_12 AND month_end_date
    WHERE transaction_type IN ('LS', 'DO')
    GROUP BY ALL),
attributed AS (
    SELECT flows.* EXCLUDE (flows_prior_transfer, flows_post_transfer), withdrawal_date,
           flows_prior_transfer, flows_post_transfer,
           coalesce(withdrawn, 0)::DECIMAL(28,2) AS withdrawal_amount,
           nullif(withdrawn, 0) / nullif(flows_prior_transfer, 0)::DOUBLE
               AS proportion_withdrawal_prior,
           nullif(withdrawn, 0) / nullif(flows_post_transfer, 0)::DOUBLE
               AS proportion_withdrawal_post,
           coalesce(total, 0)::DECIMAL(28,2) AS total_inflows,
           coalesce(mm, 0)::DECIMAL(28,2) AS mm_flows,
           coalesce(tp, 0)::DECIMAL(28,2) AS tp_flows,
           coalesce(mm / nullif(total, 0)::DOUBLE, 0) AS mm_flow_percentage,
           coalesce(tp / nullif(total, 0)::DOUBLE, 0) AS tp_flow_percentage,
           mm_flow_percentage * flows_prior_transfer AS final_mm,
           tp_flow_percentage * flows_prior_transfer AS final_tp
    FROM quarterly_transfer_flows flows
    LEFT JOIN earliest USING (month_end_date, policy_id, product_id)
    LEFT JOIN inflows USING (month_end_date, policy_id))
SELECT DISTINCT attributed.*, investment_specialist_id, specialist_channel AS channel_split
FROM attributed
LEFT JOIN specialist_coverage cover
  ON cover.consultant_id = attributed.consultant_id AND broker_known
 AND transfer_date BETWEEN cover.start_date AND cover.end_date
WHERE greatest(final_mm, final_tp) > 0
