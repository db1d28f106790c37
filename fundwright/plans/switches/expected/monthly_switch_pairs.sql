-- uses: monthly_switch_legs, manager_switches
WITH moved AS (
    FROM monthly_switch_legs JOIN manager_switches USING (policy_id)
    WHERE price_date BETWEEN start_date AND end_date),
ins AS (
    SELECT DISTINCT month_end, price_date, policy_id, product_id, fund_id, unit_holder_id,
           broker_id, investment_specialist_id, investment_specialist_channel,
           policy_transaction_number, transaction_reference_number,
           start_date AS portfolio_switch_date, current_wrap_fund_name AS switch_in_wrap_fund_name,
           'HOUSE' AS switch_in_manager_code, gross_amount AS switch_in_gross_amount,
           net_amount AS switch_in_net_amount, mmtp_split AS switch_in_mmtp_split
    FROM moved JOIN month_bounds USING (month_end)
    WHERE net_amount > 0 AND price_date >= first_day
      AND start_date BETWEEN span_start AND last_day),
outs AS (
    SELECT DISTINCT month_end, policy_id, policy_transaction_number, price_date AS out_date,
           previous_wrap_fund_name AS switch_out_wrap_fund_name,
           previous_manager_code AS switch_out_manager_code,
           gross_amount AS switch_out_gross_amount, net_amount AS switch_out_net_amount,
           mmtp_split AS switch_out_mmtp_split,
           if(mmtp_split = 'TP', abs(gross_amount), 0)::DECIMAL(18,2) AS switch_gross_amount,
           if(mmtp_split = 'TP', -net_amount, 0)::DECIMAL(18,2) AS switch_net_amount
    FROM moved
    WHERE net_amount < 0)
SELECT * EXCLUDE (out_date)
FROM ins JOIN outs USING (month_end, policy_id, policy_transaction_number)
WHERE switch_in_net_amount = -switch_out_net_amount
