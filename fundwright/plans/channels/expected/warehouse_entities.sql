SELECT * FROM entities WHERE db_name = 'warehouse'
