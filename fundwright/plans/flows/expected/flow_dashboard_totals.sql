SELECT grouping(month_end, product_id, manco_type)::INT AS rolled_up,
       month_end, product_id, manco_type,
       coalesce(sum(gross_amount) FILTER (contribution_type = 'C'), 0)::DECIMAL(28,2)
           AS contributions,
       coalesce(sum(gross_amount) FILTER (contribution_type = 'W'), 0)::DECIMAL(28,2)
           AS withdrawals,
       count(DISTINCT policy_id) AS policies, count(DISTINCT unit_holder_id) AS unit_holders
FROM (SELECT *, last_day(effective_date) AS month_end FROM monthly_tx)
WHERE contribution_type IN ('C', 'W')
GROUP BY CUBE (month_end, product_id, manco_type)
HAVING count(*) > 0
