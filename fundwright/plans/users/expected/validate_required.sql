-- uses: flatten_records
SELECT DISTINCT file_name, user_index, user_ref, missing_field
FROM (SELECT *, unnest(['user_ref', 'family_name', 'birth_date']) AS missing_field,
             unnest([user_ref IS NULL, family_name IS NULL, birth_date IS NULL]) AS is_missing
      FROM flatten_records)
WHERE is_missing
