SELECT entity_id AS portfolio_id, natural_key AS portfolio_code, manager_code
FROM entities
WHERE db_name = 'warehouse' AND kind = 'portfolio'
