-- uses: warehouse_entities
-- This leaves out the rows of zeros that the query gives for an empty table.
WITH ids (table_name, kind, entity_id) AS (
    SELECT 'fund_tx', unnest(['policy', 'product', 'fund', 'unit_holder']),
           unnest([policy_id, product_id, fund_id, unit_holder_id]) FROM fund_tx
    UNION ALL SELECT 'monthly_tx', unnest(['policy', 'product', 'unit_holder']),
                     unnest([policy_id, product_id, unit_holder_id]) FROM monthly_tx
    UNION ALL SELECT 'policy_broker', unnest(['policy', 'broker']),
                     unnest([policy_id, broker_id]) FROM policy_broker
    UNION ALL SELECT 'policy_attrs', 'policy', policy_id FROM policy_attrs
    UNION ALL SELECT 'fund_attrs', 'fund', fund_id FROM fund_attrs)
SELECT table_name, kind || '_id' AS column_name, count(*) AS total_rows,
       count(*) - count(entity_id) AS null_rows,
       count(entity_id) FILTER (db_name IS NULL) AS orphan_rows,
       count(DISTINCT entity_id) FILTER (db_name IS NULL) AS orphan_ids
FROM ids LEFT JOIN warehouse_entities USING (kind, entity_id)
GROUP BY ALL
