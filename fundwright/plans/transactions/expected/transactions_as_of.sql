SELECT leg.policy_id, leg.fund_id, price_date, transaction_reference_number, net_amount, broker_id,
       policy.version_id AS policy_version_id, wrap_fund_name, fund.version_id AS fund_version_id,
       fund_category, total_expense_ratio,
       if(asset_manager_number = 'AM0', 'MM', 'TP') AS mmtp_split
FROM fund_tx leg
LEFT JOIN policy_broker broker
  ON broker.policy_id = leg.policy_id AND price_date BETWEEN broker.start_date AND broker.end_date
LEFT JOIN policy_attrs policy
  ON policy.policy_id = leg.policy_id AND price_date BETWEEN policy.start_date AND policy.end_date
LEFT JOIN fund_attrs fund
  ON fund.fund_id = leg.fund_id AND price_date BETWEEN fund.start_date AND fund.end_date
