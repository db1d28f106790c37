-- uses: wrap_fund_history, model_portfolios
SELECT DISTINCT policy_id, history.start_date, history.end_date, current_wrap_fund_name,
       current_portfolio_code, model.fund_id AS current_fund_id, previous_wrap_fund_name,
       previous_portfolio_code, origin.manager_code AS previous_manager_code
FROM wrap_fund_history history
JOIN model_portfolios target ON target.portfolio_code = current_portfolio_code
LEFT JOIN model_portfolios origin ON origin.portfolio_code = previous_portfolio_code
LEFT JOIN dated_links model
  ON model.kind = 'model_funds' AND model.portfolio_id = target.portfolio_id
 AND history.start_date BETWEEN model.start_date AND model.end_date
WHERE target.manager_code = 'HOUSE' AND origin.manager_code IS DISTINCT FROM 'HOUSE'
