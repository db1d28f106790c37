-- uses: latest_per_key
SELECT batch_id, 1::SMALLINT AS load_action, fund_id, DATE '1753-01-01' AS start_date,
       DATE '9999-12-31' AS end_date,
       * EXCLUDE (stage_id, batch_id, is_valid, fund_id, effective_date)
FROM fund_stage ANTI JOIN fund_attrs USING (fund_id)
WHERE stage_id IN (SELECT staged_stage_id FROM latest_per_key)
