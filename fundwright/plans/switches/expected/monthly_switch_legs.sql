-- uses: month_bounds, typed_legs, specialist_coverage
SELECT DISTINCT bounds.month_end, leg.policy_id, product_id, leg.fund_id, unit_holder_id,
       broker.broker_id, investment_specialist_id,
       if(investment_specialist_id IS NULL, NULL, coalesce(specialist_channel, 'IS'))
           AS investment_specialist_channel,
       price_date, policy_transaction_number, transaction_reference_number,
       if(asset_manager_number = 'AM0', 'MM', 'TP') AS mmtp_split, gross_amount, net_amount
FROM typed_legs leg
JOIN month_bounds bounds ON price_date BETWEEN span_start AND last_day
JOIN policy_broker broker
  ON broker.policy_id = leg.policy_id
 AND bounds.month_end BETWEEN broker.start_date AND broker.end_date
LEFT JOIN specialist_coverage cover
  ON cover.broker_id = broker.broker_id AND price_date BETWEEN cover.start_date AND cover.end_date
LEFT JOIN fund_attrs fund
  ON fund.fund_id = leg.fund_id AND price_date BETWEEN fund.start_date AND fund.end_date
WHERE is_switch
