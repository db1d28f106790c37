SELECT policy_id, last_day(effective_date) AS month_end,
       coalesce(sum(inflow) FILTER (manco_type = 'MM'), 0)::DECIMAL(28,2) AS mm_flows,
       coalesce(sum(inflow) FILTER (manco_type = 'TP'), 0)::DECIMAL(28,2) AS tp_flows,
       coalesce(sum(inflow), 0)::DECIMAL(28,2) AS total_inflows
FROM (SELECT *, if(transaction_type IN ('LS', 'DO'), gross_amount, 0) AS inflow FROM monthly_tx)
WHERE year(effective_date) = 2024 AND transaction_type != 'X'
GROUP BY ALL
