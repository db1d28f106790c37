-- uses: user_lists
SELECT file_name, timezone('UTC', landed_at)::DATE AS landed_day, strlen(file_text) AS byte_count,
       len(users)::INT AS user_count, file_text
FROM user_lists
