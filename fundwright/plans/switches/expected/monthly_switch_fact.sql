-- uses: monthly_switch_pairs, mart_ids
SELECT strftime(month_end, 'SWITCH-%Y-%m') AS batch_id, true AS is_valid, 'warehouse' AS provider,
       'fund_tx' AS data_source,
       pair.* EXCLUDE (month_end) REPLACE (
           policy.mart_id AS policy_id, product.mart_id AS product_id, fund.mart_id AS fund_id,
           holder.mart_id AS unit_holder_id, broker.mart_id AS broker_id,
           specialist.mart_id AS investment_specialist_id)
FROM monthly_switch_pairs pair
JOIN mart_ids policy ON policy.kind = 'policy' AND policy.warehouse_id = policy_id
JOIN mart_ids product ON product.kind = 'product' AND product.warehouse_id = product_id
JOIN mart_ids fund ON fund.kind = 'fund' AND fund.warehouse_id = fund_id
JOIN mart_ids holder ON holder.kind = 'unit_holder' AND holder.warehouse_id = unit_holder_id
LEFT JOIN mart_ids broker ON broker.kind = 'broker' AND broker.warehouse_id = broker_id
LEFT JOIN mart_ids specialist
  ON specialist.kind = 'user' AND specialist.warehouse_id = investment_specialist_id
 AND specialist.user_role = 'Investment Specialist'
