-- uses: mart_ids
WITH legs AS (
    SELECT policy_id, product_id, fund_id, unit_holder_id, price_date, policy_transaction_number,
           transaction_reference_number, gross_amount, net_amount,
           CASE WHEN NOT EXISTS (FROM mart_ids WHERE kind = 'policy' AND warehouse_id = policy_id)
                THEN 'policy'
                WHEN NOT EXISTS (FROM mart_ids WHERE kind = 'product' AND warehouse_id = product_id)
                THEN 'product'
                WHEN NOT EXISTS (FROM mart_ids WHERE kind = 'fund' AND warehouse_id = fund_id)
                THEN 'fund'
                WHEN NOT EXISTS (FROM mart_ids
                                 WHERE kind = 'unit_holder' AND warehouse_id = unit_holder_id)
                THEN 'unit_holder'
           END AS missing_kind
    FROM fund_tx)
SELECT * FROM legs WHERE missing_kind IS NOT NULL
UNION ALL
SELECT legs.* REPLACE (policy.mart_id AS policy_id, product.mart_id AS product_id,
                       fund.mart_id AS fund_id, holder.mart_id AS unit_holder_id)
FROM legs
JOIN mart_ids policy ON policy.kind = 'policy' AND policy.warehouse_id = policy_id
JOIN mart_ids product ON product.kind = 'product' AND product.warehouse_id = product_id
JOIN mart_ids fund ON fund.kind = 'fund' AND fund.warehouse_id = fund_id
JOIN mart_ids holder ON holder.kind = 'unit_holder' AND holder.warehouse_id = unit_holder_id
