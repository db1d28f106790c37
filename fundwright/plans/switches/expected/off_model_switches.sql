-- uses: typed_legs, coded_policy_versions, model_portfolios
WITH placed AS (
    SELECT DISTINCT row_id, portfolio_id, fund_id, price_date, month_end, net_amount
    FROM (SELECT *, row_number() OVER () AS row_id FROM typed_legs
          WHERE is_switch AND net_amount > 0)
    JOIN coded_policy_versions USING (policy_id)
    JOIN model_portfolios USING (portfolio_code)
    WHERE price_date BETWEEN start_date AND end_date),
judged AS (
    SELECT *, NOT EXISTS (FROM dated_links model
                          WHERE kind = 'model_funds' AND model.portfolio_id = placed.portfolio_id
                            AND model.fund_id = placed.fund_id
                            AND price_date BETWEEN start_date AND end_date) AS is_off
    FROM placed)
SELECT portfolio_id, month_end, count(*) AS legs, sum(net_amount)::DECIMAL(28,2) AS switched_in,
       count(*) FILTER (is_off) AS off_model_legs,
       sum(if(is_off, net_amount, 0))::DECIMAL(28,2) AS off_model_amount
FROM judged
GROUP BY ALL
