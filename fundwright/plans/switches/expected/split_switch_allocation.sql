-- uses: unpaired_switch_legs
WITH stretches AS (
    SELECT *, sum(size) OVER (PARTITION BY policy_id, policy_transaction_number, is_in
                              ORDER BY fund_id NULLS FIRST) AS ends
    FROM (SELECT policy_id, policy_transaction_number, fund_id, sum(net_amount) > 0 AS is_in,
                 abs(sum(net_amount)) AS size
          FROM (SELECT DISTINCT * FROM unpaired_switch_legs WHERE fund_id IS NOT NULL)
          GROUP BY ALL))
SELECT policy_id, policy_transaction_number, outs.fund_id AS from_fund_id,
       ins.fund_id AS to_fund_id,
       (least(outs.ends, ins.ends)
        - greatest(outs.ends - outs.size, ins.ends - ins.size))::DECIMAL(28,2) AS allocated
FROM stretches outs JOIN stretches ins USING (policy_id, policy_transaction_number)
WHERE ins.is_in AND NOT outs.is_in AND allocated > 0
