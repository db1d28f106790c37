-- The mart after a sync, with null for the ids that the sync is free to choose.
SELECT entity_id, kind, natural_key, user_role, false AS is_new
FROM entities
WHERE db_name = 'mart'
UNION ALL
SELECT NULL, kind, natural_key, first(user_role ORDER BY entity_id), true
FROM entities
WHERE kind IN ('policy', 'product', 'fund', 'unit_holder', 'broker', 'user')
  AND natural_key IS NOT NULL AND db_name IN ('warehouse', 'mart')
GROUP BY kind, natural_key
HAVING bool_and(db_name = 'warehouse')
