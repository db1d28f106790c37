-- uses: typed_legs
SELECT month_end, product_id, list_min(groups) AS group_name, count(*) AS legs,
       count(DISTINCT policy_id) AS policies,
       coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS gross_total,
       coalesce(sum(net_amount), 0)::DECIMAL(28,2) AS net_total
FROM typed_legs
WHERE price_date IS NOT NULL
GROUP BY ALL
