-- uses: fund_history_repair
WITH days AS (SELECT DATE '2023-01-01' + n::INT AS day FROM range(731) AS numbers (n)),
holdings AS (
    SELECT fund_id, policy_id, day, sum(net_amount) AS holding
    FROM fund_tx JOIN days ON price_date <= day
    WHERE fund_id IS NOT NULL
    GROUP BY ALL),
balances AS (
    SELECT fund_id, day, sum(holding) AS balance FROM holdings WHERE holding > 0 GROUP BY ALL)
SELECT last_day(day) AS month_end, balances.fund_id, asset_manager_number,
       count(*)::INT AS held_days,
       (count(*) - count(total_expense_ratio))::INT AS unrated_days,
       sum(balance)::DOUBLE / max(day(last_day(day))) AS average_balance,
       sum(balance::DOUBLE * coalesce(total_expense_ratio, 0)::DOUBLE / 365) AS accrued_expenses
FROM balances
LEFT JOIN fund_history_repair AS terms
  ON terms.fund_id = balances.fund_id AND day BETWEEN start_date AND end_date
GROUP BY ALL
