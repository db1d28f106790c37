-- uses: coded_policy_versions, model_portfolios
SELECT wrap_fund_name, portfolio_code, count(DISTINCT version_id) AS versions,
       count(DISTINCT portfolio_id) AS portfolios
FROM coded_policy_versions LEFT JOIN model_portfolios USING (portfolio_code)
WHERE wrap_fund_name IS NOT NULL
GROUP BY ALL
