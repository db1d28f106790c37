-- uses: typed_legs
WITH active AS (
    SELECT fund_id, 12 * (year(price_date) - 2023) + month(price_date) AS x,
           coalesce(sum(gross_amount), 0)::DOUBLE AS inflow
    FROM typed_legs
    WHERE fund_id IS NOT NULL AND year(price_date) IN (2023, 2024)
      AND list_contains(groups, 'Contributions')
    GROUP BY ALL),
series AS (
    SELECT fund_id, x, inflow, coalesce(inflow, 0) AS y
    FROM (SELECT fund_id, unnest(range(1, 25)) AS x FROM (SELECT DISTINCT fund_id FROM active))
    LEFT JOIN active USING (fund_id, x))
SELECT fund_id, count(inflow)::INT AS active_months, avg(y) AS mean_inflow,
       regr_slope(y, x) AS slope, regr_intercept(y, x) + 25 * regr_slope(y, x) AS forecast
FROM series
GROUP BY fund_id
