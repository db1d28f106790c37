-- uses: typed_legs, scd2_split, scd2_insert_new
WITH phases (phase, legs_until, logs_until) AS (
    VALUES ('before', TIMESTAMPTZ '2024-12-01 00:00:00+00', TIMESTAMPTZ '2024-10-29 00:00:00+00'),
           ('after', 'infinity', 'infinity')),
funds (phase, fund_id, end_date) AS (
    SELECT unnest(['before', 'after']), fund_id, end_date FROM fund_attrs
    UNION ALL SELECT 'after', fund_id, start_date - 1 FROM scd2_split WHERE batch_id = 'BATCH-01'
    UNION ALL SELECT 'after', fund_id, end_date FROM scd2_insert_new WHERE batch_id = 'BATCH-01')
SELECT phase, 'transaction_summary' AS table_name, month_end AS period_date,
       count(DISTINCT (product_id, list_min(groups))) AS row_count,
       count(DISTINCT product_id) AS distinct_ids,
       coalesce(sum(net_amount), 0)::DECIMAL(28,2) AS net_total
FROM typed_legs JOIN phases ON loaded_at < legs_until
WHERE price_date IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT phase, 'run_logs', timezone('UTC', logged_at)::DATE, count(DISTINCT log_id),
       count(DISTINCT run_id), NULL
FROM workspace_logs JOIN phases ON ingested_at < logs_until
WHERE kind = 'run'
GROUP BY ALL
UNION ALL
SELECT phase, 'fund_dimension', end_date, count(*), count(DISTINCT fund_id), NULL
FROM funds
GROUP BY ALL
