SELECT last_day(full_date) AS month_end, min(full_date) AS first_day, max(full_date) AS last_day,
       (min(full_date) - INTERVAL 1 MONTH)::DATE AS span_start
FROM lookups
WHERE kind = 'calendar' AND year(full_date) = 2024
GROUP BY ALL
