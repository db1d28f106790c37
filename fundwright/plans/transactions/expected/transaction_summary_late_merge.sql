-- uses: transaction_summary_load
WITH stored AS (
    SELECT month_end, product_id, list_min(groups) AS group_name, count(*) AS previous_legs,
           coalesce(sum(net_amount), 0)::DECIMAL(28,2) AS previous_net_total
    FROM typed_legs
    WHERE loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'
    GROUP BY ALL)
SELECT merged.*, previous_legs, previous_net_total,
       CASE WHEN previous_legs IS NULL THEN 'added' WHEN legs > previous_legs THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM transaction_summary_load merged
LEFT JOIN stored
  ON stored.month_end = merged.month_end
 AND stored.product_id IS NOT DISTINCT FROM merged.product_id
 AND stored.group_name IS NOT DISTINCT FROM merged.group_name
