-- uses: monthly_switch_pairs
SELECT * EXCLUDE (month_end) FROM monthly_switch_pairs WHERE month_end = DATE '2024-12-31'
