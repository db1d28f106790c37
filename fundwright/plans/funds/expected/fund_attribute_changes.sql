WITH texts AS (
    SELECT fund_id, version_id, start_date AS changed_on,
           COLUMNS(* EXCLUDE (version_id, batch_id, load_action, fund_id, start_date, end_date,
                              provider, data_source, hash_key))::VARCHAR
    FROM fund_attrs)
SELECT fund_id, version_id, changed_on, attribute_name,
       lag(new_value) OVER in_order AS old_value, new_value
FROM texts UNPIVOT INCLUDE NULLS (
    new_value FOR attribute_name IN (COLUMNS(* EXCLUDE (fund_id, version_id, changed_on))))
WINDOW in_order AS (PARTITION BY fund_id, attribute_name ORDER BY changed_on, version_id)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
