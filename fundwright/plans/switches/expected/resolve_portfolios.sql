-- uses: wrap_fund_history, model_portfolios
WITH managers AS (SELECT DISTINCT portfolio_code, manager_code FROM model_portfolios)
SELECT history.* EXCLUDE (previous_portfolio_code), target.manager_code AS current_manager_code,
       previous_portfolio_code, origin.manager_code AS previous_manager_code
FROM wrap_fund_history history
LEFT JOIN managers target ON target.portfolio_code = current_portfolio_code
LEFT JOIN managers origin ON origin.portfolio_code = previous_portfolio_code
