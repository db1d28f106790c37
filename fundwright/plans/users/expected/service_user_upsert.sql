-- uses: service_user_ingest
WITH user_records AS (
    SELECT user_ref, landed_at, file_name, user_index, full_name, birth_date,
           count(service_index) AS services, count(*) FILTER (is_active) AS active_services
    FROM service_user_ingest JOIN api_extracts USING (file_name)
    WHERE is_valid
    GROUP BY ALL)
SELECT user_ref, file_name, full_name, birth_date, services, active_services,
       count(*) OVER (PARTITION BY user_ref) AS records,
       min(landed_at) OVER (PARTITION BY user_ref) AS first_landed_at
FROM user_records
QUALIFY 1 = row_number() OVER (PARTITION BY user_ref
                               ORDER BY landed_at DESC, file_name DESC, user_index DESC)
