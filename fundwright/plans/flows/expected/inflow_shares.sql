-- uses: monthly_inflows
SELECT *, mm_flows / nullif(total_inflows, 0)::DOUBLE AS mm_flow_percentage,
       tp_flows / nullif(total_inflows, 0)::DOUBLE AS tp_flow_percentage
FROM (SELECT policy_id, sum(total_inflows)::DECIMAL(28,2) AS total_inflows,
             sum(mm_flows)::DECIMAL(28,2) AS mm_flows, sum(tp_flows)::DECIMAL(28,2) AS tp_flows
      FROM monthly_inflows
      GROUP BY ALL)
