SELECT policy_id, count(*) AS inflow_rows, max(effective_date) AS last_inflow_date,
       coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS total_inflows,
       coalesce(sum(gross_amount) FILTER (manco_type = 'MM'), 0)::DECIMAL(28,2) AS mm_flows,
       coalesce(sum(gross_amount) FILTER (manco_type = 'TP'), 0)::DECIMAL(28,2) AS tp_flows,
       mm_flows / nullif(total_inflows, 0)::DOUBLE AS mm_share
FROM monthly_tx
WHERE transaction_type IN ('LS', 'DO')
GROUP BY policy_id
