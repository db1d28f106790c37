WITH codes AS (
    SELECT vec_id, array_to_string([IF(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding]))
SELECT query.vec_id AS query_id, nearest.*
FROM codes AS query,
     LATERAL (SELECT (row_number() OVER (ORDER BY distance, vec_id))::INTEGER AS rank, *
              FROM (SELECT vec_id, bit_count(xor(code, query.code))::INTEGER AS distance FROM codes)
              QUALIFY rank <= 10) AS nearest
WHERE query.vec_id % 50 = 0
