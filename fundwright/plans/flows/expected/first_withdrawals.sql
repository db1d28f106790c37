-- uses: daily_withdrawals
SELECT * FROM daily_withdrawals
QUALIFY 1 = row_number() OVER (PARTITION BY policy_id
                               ORDER BY withdrawal_date, product_id NULLS FIRST)
