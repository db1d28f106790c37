SELECT DISTINCT *
FROM (SELECT policy_id, version_id, broker_id, greatest(a.start_date, v.start_date) AS start_date,
             least(a.end_date, v.end_date) AS end_date, wrap_fund_name
      FROM policy_broker a JOIN policy_attrs v USING (policy_id))
WHERE start_date <= end_date
