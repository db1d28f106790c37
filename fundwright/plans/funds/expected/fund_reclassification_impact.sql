-- uses: scd2_insert_new, patched_versions
WITH touched AS (FROM patched_versions WHERE batch_id = 'BATCH-01'),
loaded AS (
    FROM fund_attrs ANTI JOIN touched USING (version_id)
    UNION ALL BY NAME SELECT * REPLACE (staged_effective_date AS start_date) FROM touched
    UNION ALL BY NAME SELECT fund_attrs.* REPLACE (staged_effective_date - 1 AS end_date)
                      FROM fund_attrs JOIN touched USING (version_id) WHERE effect = 'split'
    UNION ALL BY NAME FROM scd2_insert_new WHERE batch_id = 'BATCH-01'),
classified AS (
    SELECT *,
           if(EXISTS (FROM fund_attrs WHERE fund_id = leg.fund_id AND asset_manager_number = 'AM0'
                      AND price_date BETWEEN start_date AND end_date), 'MM', 'TP') AS class_before,
           if(EXISTS (FROM loaded WHERE fund_id = leg.fund_id AND asset_manager_number = 'AM0'
                      AND price_date BETWEEN start_date AND end_date), 'MM', 'TP') AS class_after
    FROM fund_tx leg)
SELECT fund_id, last_day(price_date) AS month_end, class_before, class_after, count(*) AS legs,
       count(DISTINCT policy_id) AS policies,
       coalesce(sum(net_amount), 0)::DECIMAL(28,2) AS net_total
FROM classified
WHERE class_before != class_after
GROUP BY ALL
