WITH flows AS (
    SELECT policy_id, month_end, contribution_type AS code, abs(gross_amount) AS amount,
           effective_date > month_end - INTERVAL 3 MONTH AS recent
    FROM monthly_tx
    JOIN (SELECT last_day(make_date(2024, m::INT, 1)) AS month_end FROM range(1, 13) months (m))
      ON effective_date > month_end - INTERVAL 12 MONTH AND effective_date <= month_end
    WHERE contribution_type IN ('C', 'W'))
SELECT policy_id, month_end,
       coalesce(sum(amount) FILTER (code = 'C' AND recent), 0)::DECIMAL(28,2) AS contributions_3m,
       coalesce(sum(amount) FILTER (code = 'C'), 0)::DECIMAL(28,2) AS contributions_12m,
       coalesce(sum(amount) FILTER (code = 'W' AND recent), 0)::DECIMAL(28,2) AS withdrawals_3m,
       coalesce(sum(amount) FILTER (code = 'W'), 0)::DECIMAL(28,2) AS withdrawals_12m
FROM flows
GROUP BY ALL
