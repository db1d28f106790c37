-- uses: latest_per_key
-- Each stored version that a batch affects, with the batch's non-null values laid over its own.
SELECT version_id, staged_batch_id AS batch_id, fund_id, start_date, end_date, provider,
       data_source,
       coalesce(staged_fund_status, fund_status) AS fund_status,
       coalesce(staged_fund_commencement_date, fund_commencement_date) AS fund_commencement_date,
       coalesce(staged_fund_category, fund_category) AS fund_category,
       coalesce(staged_fund_family_number, fund_family_number) AS fund_family_number,
       coalesce(staged_fund_family_description, fund_family_description)
           AS fund_family_description,
       coalesce(staged_fund_type, fund_type) AS fund_type,
       coalesce(staged_asset_manager_number, asset_manager_number) AS asset_manager_number,
       coalesce(staged_reg28_compliant, reg28_compliant) AS reg28_compliant,
       coalesce(staged_fund_range_option, fund_range_option) AS fund_range_option,
       coalesce(staged_bda_number, bda_number) AS bda_number,
       coalesce(staged_price_source, price_source) AS price_source,
       coalesce(staged_total_expense_ratio, total_expense_ratio) AS total_expense_ratio,
       coalesce(staged_asset_manager_description, asset_manager_description)
           AS asset_manager_description,
       coalesce(staged_hash_key, hash_key) AS hash_key,
       staged_effective_date, staged_provider, staged_data_source,
       if(start_date = staged_effective_date, 'correct', 'split') AS effect
FROM fund_attrs JOIN latest_per_key USING (fund_id)
WHERE if(start_date = staged_effective_date, hash_key != staged_hash_key,
         staged_effective_date BETWEEN start_date AND end_date
         AND (hash_key IS NULL OR hash_key != staged_hash_key))
