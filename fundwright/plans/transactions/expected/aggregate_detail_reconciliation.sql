-- uses: typed_legs
WITH summary AS (
    SELECT policy_id, last_day(effective_date) AS month_end, contribution_type,
           coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS aggregate_total
    FROM monthly_tx
    WHERE contribution_type IN ('C', 'W')
    GROUP BY ALL),
detail AS (
    SELECT policy_id, month_end, contribution_type,
           coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS detail_total
    FROM typed_legs
    JOIN (VALUES ('Contributions', 'C'), ('Withdrawals', 'W')) codes (group_name, contribution_type)
      ON list_contains(groups, group_name)
    WHERE price_date IS NOT NULL
    GROUP BY ALL)
SELECT policy_id, month_end, contribution_type, aggregate_total, detail_total,
       (coalesce(aggregate_total, 0) - coalesce(detail_total, 0))::DECIMAL(28,2) AS difference,
       CASE WHEN detail_total IS NULL THEN 'aggregate_only'
            WHEN aggregate_total IS NULL THEN 'detail_only' ELSE 'differs' END AS finding
FROM summary FULL JOIN detail USING (policy_id, month_end, contribution_type)
WHERE aggregate_total IS DISTINCT FROM detail_total
