WITH chosen AS (
    SELECT max(stage_id) AS stage_id, count(*) - 1 AS superseded
    FROM fund_stage
    WHERE is_valid AND fund_id IS NOT NULL
    GROUP BY batch_id, fund_id)
SELECT staged.batch_id, staged.fund_id, stage_id, superseded,
       count(*) FILTER (start_date = effective_date AND stored.hash_key != staged.hash_key)
           AS corrections,
       count(*) FILTER (start_date < effective_date AND effective_date <= end_date
                        AND (stored.hash_key IS NULL OR stored.hash_key != staged.hash_key))
           AS splits,
       CASE WHEN count(version_id) = 0 THEN 'new'
            WHEN splits > 0 THEN 'split'
            WHEN corrections > 0 THEN 'correct'
            WHEN bool_or(effective_date BETWEEN start_date AND end_date) THEN 'unchanged'
            ELSE 'uncovered'
       END AS outcome
FROM chosen
JOIN fund_stage staged USING (stage_id)
LEFT JOIN fund_attrs stored ON stored.fund_id = staged.fund_id
GROUP BY staged.batch_id, staged.fund_id, stage_id, superseded
