-- uses: typed_legs
WITH legs AS (
    SELECT DISTINCT policy_id, policy_transaction_number, fund_id, net_amount
    FROM typed_legs
    WHERE is_switch)
SELECT outs.fund_id AS from_fund_id, ins.fund_id AS to_fund_id,
       sum(ins.net_amount)::DECIMAL(28,2) AS switched
FROM legs outs JOIN legs ins USING (policy_id, policy_transaction_number)
WHERE ins.net_amount > 0 AND ins.net_amount = -outs.net_amount AND ins.fund_id != outs.fund_id
GROUP BY ALL
