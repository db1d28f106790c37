WITH arrivals AS (
    SELECT policy_id, broker_id, min(start_date) AS arrived,
           min(min(start_date)) OVER (PARTITION BY policy_id) AS opened
    FROM policy_broker
    WHERE broker_id IS NOT NULL AND start_date <= DATE '2024-12-31'
    GROUP BY policy_id, broker_id),
waits AS (
    SELECT opened, min(arrived - opened) FILTER (arrived > opened) AS wait
    FROM arrivals GROUP BY policy_id, opened)
SELECT date_trunc('month', opened)::DATE AS cohort_month, count(*) AS policies,
       count(*) FILTER (wait <= 90) AS moved_90, count(*) FILTER (wait <= 180) AS moved_180,
       count(*) FILTER (wait <= 365) AS moved_365, count(wait) AS moved_ever,
       avg(wait) AS mean_days_to_move
FROM waits
GROUP BY ALL
