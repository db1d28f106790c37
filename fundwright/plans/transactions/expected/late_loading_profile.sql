SELECT last_day(price_date) AS month_end, count(*) AS legs,
       avg(loaded_on - price_date) AS mean_delay_days,
       max(loaded_on - price_date)::INT AS max_delay_days, count(*) FILTER (is_late) AS late_legs,
       coalesce(sum(abs(gross_amount)) FILTER (is_late), 0)::DECIMAL(28,2) AS late_turnover
FROM (SELECT *, timezone('UTC', loaded_at)::DATE AS loaded_on,
             loaded_on > last_day(price_date) + 5 AS is_late
      FROM fund_tx)
WHERE price_date IS NOT NULL
GROUP BY ALL
