WITH positions AS (
    SELECT policy_id, fund_id, sum(net_amount)::DECIMAL(28,2) AS net_invested,
           max(price_date) AS last_price_date
    FROM fund_tx
    WHERE fund_id IS NOT NULL AND price_date <= DATE '2024-12-31'
    GROUP BY ALL
    HAVING net_invested > 0)
SELECT policy_id, fund_id, version_id, net_invested, last_price_date,
       net_invested / total::DOUBLE AS policy_share, fund_status, fund_category,
       asset_manager_number
FROM (SELECT *, sum(net_invested) OVER (PARTITION BY policy_id) AS total FROM positions)
LEFT JOIN (FROM fund_attrs WHERE DATE '2024-12-31' BETWEEN start_date AND end_date) USING (fund_id)
