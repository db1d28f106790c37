SELECT * EXCLUDE (rest),
       if(contains(rest, ')'), trim(split_part(rest, ')', 1), ' '), NULL) AS portfolio_code
FROM (SELECT *, substr(wrap_fund_name, nullif(strpos(wrap_fund_name, '('), 0) + 1) AS rest
      FROM policy_attrs)
