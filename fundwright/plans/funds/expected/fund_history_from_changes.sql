WITH daily AS (
    FROM fund_stage
    WHERE is_valid AND fund_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY fund_id, effective_date)),
changes AS (
    FROM daily
    QUALIFY hash_key IS NULL OR hash_key IS DISTINCT FROM
            lag(hash_key) OVER (PARTITION BY fund_id ORDER BY effective_date))
SELECT stage_id, fund_id,
       CASE WHEN row_number() OVER in_order = 1 THEN DATE '1753-01-01' ELSE effective_date END
           AS start_date,
       lead(effective_date - 1, 1, DATE '9999-12-31') OVER in_order AS end_date,
       last_value(COLUMNS(* EXCLUDE (stage_id, batch_id, is_valid, fund_id, effective_date,
                                     provider, data_source, hash_key)) IGNORE NULLS) OVER in_order,
       hash_key
FROM changes
WINDOW in_order AS (PARTITION BY fund_id ORDER BY effective_date)
