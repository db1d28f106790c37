SELECT *, if(json_type(document, 'users') = 'ARRAY', json_extract(document, '$.users[*]'), NULL)
              AS users
FROM (SELECT *, if(json_valid(file_text), file_text, NULL) AS document FROM api_extracts)
