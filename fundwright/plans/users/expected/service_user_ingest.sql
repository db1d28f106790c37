-- uses: flatten_records, warehouse_entities
SELECT file_name, user_index, service_index, user_ref,
       coalesce(given_name || ' ' || family_name, given_name, family_name) AS full_name,
       birth_date, product_code,
       (SELECT min(entity_id) FROM warehouse_entities
        WHERE kind = 'product' AND natural_key = product_code) AS product_id,
       start_date, end_date,
       coalesce(DATE '2024-10-31' BETWEEN start_date AND coalesce(end_date, 'infinity'), false)
           AS is_active,
       user_ref IS NOT NULL AND family_name IS NOT NULL AND birth_date IS NOT NULL AS is_valid
FROM flatten_records
