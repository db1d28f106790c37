SELECT batch_id, count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid IS NULL) AS unjudged_rows,
       count(DISTINCT fund_id) FILTER (is_valid) AS loadable_funds,
       if(invalid_rows = 0, 1, 2)::SMALLINT AS atomic_status,
       if(invalid_rows = 0, 1, 3)::SMALLINT AS lenient_status,
       if(invalid_rows = 0, 'Load passed', 'Load passed but some invalid records')
           AS lenient_message
FROM fund_stage
GROUP BY batch_id
