-- uses: quarterly_transfer_flows
SELECT * EXCLUDE (month_end_date)
FROM quarterly_transfer_flows
WHERE month_end_date = DATE '2024-12-31'
