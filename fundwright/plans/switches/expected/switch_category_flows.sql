-- uses: typed_legs
SELECT month_end, fund_category, if(asset_manager_number = 'AM0', 'MM', 'TP') AS mmtp_split,
       sum(greatest(net_amount, 0))::DECIMAL(28,2) AS switched_in,
       sum(greatest(-net_amount, 0))::DECIMAL(28,2) AS switched_out,
       sum(net_amount)::DECIMAL(28,2) AS net_flow
FROM typed_legs leg
LEFT JOIN fund_attrs fund
  ON fund.fund_id = leg.fund_id AND price_date BETWEEN start_date AND end_date
WHERE is_switch AND price_date IS NOT NULL AND net_amount != 0
GROUP BY ALL
