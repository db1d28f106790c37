-- uses: user_lists
WITH people AS (
    SELECT file_name, landed_at, generate_subscripts(users, 1)::INT - 1 AS user_index,
           unnest(users) AS person
    FROM user_lists),
entries AS (
    SELECT *, unnest(if(services > 0, range(services), [NULL]))::INT AS service_index
    FROM (SELECT *, json_array_length(person, '$.services')::BIGINT AS services FROM people)),
fields AS (
    SELECT *, json_extract(person, '$.services[' || service_index || ']') AS service,
           [if(json_type(leaf) = 'VARCHAR', nullif(trim(leaf ->> '$', ' '), ''), NULL)
            FOR leaf IN [json_extract(person, '$.userRef'), json_extract(person, '$.name.given'),
                         json_extract(person, '$.name.family'), json_extract(person, '$.birthDate'),
                         json_extract(service, '$.productCode'),
                         json_extract(service, '$.startDate'), json_extract(service, '$.endDate')]]
               AS texts
    FROM entries)
SELECT file_name, landed_at, user_index, service_index, texts[1] AS user_ref,
       texts[2] AS given_name, texts[3] AS family_name, dates[4] AS birth_date,
       texts[5] AS product_code, dates[6] AS start_date, dates[7] AS end_date
FROM (SELECT *, [if(text ~ '\d{4}-\d\d-\d\d', try_cast(text AS DATE), NULL) FOR text IN texts]
                    AS dates
      FROM fields)
