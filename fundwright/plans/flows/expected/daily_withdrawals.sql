SELECT policy_id, product_id, effective_date AS withdrawal_date,
       coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS withdrawal_amount
FROM monthly_tx
WHERE contribution_type = 'W' AND effective_date BETWEEN DATE '2024-04-01' AND DATE '2024-12-31'
GROUP BY ALL
