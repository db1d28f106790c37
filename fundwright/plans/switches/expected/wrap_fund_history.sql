-- uses: coded_policy_versions, warehouse_entities
SELECT policy_id, start_date, end_date, wrap_fund_name AS current_wrap_fund_name,
       lag(wrap_fund_name) OVER in_order AS previous_wrap_fund_name,
       portfolio_code AS current_portfolio_code,
       lag(portfolio_code) OVER in_order AS previous_portfolio_code
FROM coded_policy_versions
WHERE start_date < end_date
  AND policy_id IN (SELECT entity_id FROM warehouse_entities WHERE kind = 'policy')
WINDOW in_order AS (PARTITION BY policy_id ORDER BY start_date, version_id)
