WITH months AS (
    SELECT last_day(month) AS month_end, month::DATE - 1 AS before
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS starts (month)),
balances AS (
    SELECT policy_id, month_end, before, coalesce(sum(net_amount), 0) AS new_balance,
           coalesce(sum(net_amount) FILTER (price_date <= before), 0) AS old_balance
    FROM fund_tx JOIN months ON price_date <= month_end
    GROUP BY ALL),
brokers AS (
    SELECT policy_id, day, first(broker_id ORDER BY start_date DESC, broker_id) AS broker
    FROM policy_broker
    JOIN (SELECT month_end AS day FROM months UNION SELECT before FROM months)
      ON day BETWEEN start_date AND end_date
    WHERE broker_id IS NOT NULL
    GROUP BY ALL),
parties AS (
    SELECT *, broker_id IS NOT DISTINCT FROM old_broker AS was,
           broker_id IS NOT DISTINCT FROM new_broker AS stays
    FROM (SELECT DISTINCT balances.*, old.broker AS old_broker, new.broker AS new_broker,
                 unnest([old.broker, new.broker]) AS broker_id
          FROM balances
          LEFT JOIN brokers old ON old.policy_id = balances.policy_id AND old.day = before
          LEFT JOIN brokers new ON new.policy_id = balances.policy_id AND new.day = month_end))
SELECT month_end, broker_id, count(*) FILTER (stays) AS policies,
       sum(if(was, old_balance, 0))::DECIMAL(28,2) AS opening_balance,
       sum(if(was, 0, old_balance))::DECIMAL(28,2) AS transferred_in,
       sum(if(stays, 0, old_balance))::DECIMAL(28,2) AS transferred_out,
       sum(if(stays, new_balance - old_balance, 0))::DECIMAL(28,2) AS net_flow,
       sum(if(stays, new_balance, 0))::DECIMAL(28,2) AS closing_balance
FROM parties
GROUP BY ALL
