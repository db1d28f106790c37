-- uses: portfolio_switch_fact
SELECT *, rank() OVER (PARTITION BY investment_specialist_id, investment_specialist_channel
                       ORDER BY net_total DESC)::INT AS broker_rank
FROM (SELECT investment_specialist_id, investment_specialist_channel, broker_id,
             count(*) AS fact_rows, count(DISTINCT policy_id) AS policies,
             coalesce(sum(switch_gross_amount), 0)::DECIMAL(28,2) AS gross_total,
             coalesce(sum(switch_net_amount), 0)::DECIMAL(28,2) AS net_total
      FROM portfolio_switch_fact
      GROUP BY ALL)
