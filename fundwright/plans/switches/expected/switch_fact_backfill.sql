-- uses: monthly_switch_fact
SELECT month_end, batch_id, count(is_valid) AS fact_rows, count(DISTINCT policy_id) AS policies,
       coalesce(sum(switch_gross_amount), 0)::DECIMAL(28,2) AS gross_total,
       coalesce(sum(switch_net_amount), 0)::DECIMAL(28,2) AS net_total
FROM (SELECT last_day(make_date(2024, m::INT, 1)) AS month_end,
             strftime(month_end, 'SWITCH-%Y-%m') AS batch_id
      FROM range(1, 13) months (m))
LEFT JOIN monthly_switch_fact USING (batch_id)
GROUP BY ALL
