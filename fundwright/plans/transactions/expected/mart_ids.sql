SELECT kind, here.entity_id AS warehouse_id, there.entity_id AS mart_id, there.user_role
FROM entities here JOIN entities there USING (kind, natural_key)
WHERE here.db_name = 'warehouse' AND there.db_name = 'mart'
