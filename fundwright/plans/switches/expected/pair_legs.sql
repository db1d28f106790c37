-- uses: typed_legs
SELECT DISTINCT policy_id, policy_transaction_number, ins.net_amount, ins.fund_id AS in_fund_id,
       ins.transaction_reference_number AS in_reference_number, ins.price_date AS in_price_date,
       outs.price_date AS out_price_date, outs.gross_amount AS out_gross_amount
FROM typed_legs ins JOIN typed_legs outs USING (policy_id, policy_transaction_number)
WHERE ins.is_switch AND outs.is_switch AND ins.net_amount > 0 AND ins.net_amount = -outs.net_amount
