-- uses: monthly_switch_legs
SELECT * EXCLUDE (month_end) FROM monthly_switch_legs WHERE month_end = DATE '2024-12-31'
