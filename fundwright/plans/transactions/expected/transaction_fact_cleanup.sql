SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM fund_tx
GROUP BY ALL
