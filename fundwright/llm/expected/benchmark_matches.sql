WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS place,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
asked AS (SELECT DISTINCT id AS item_id, unnest(terms) AS term FROM texts WHERE is_item),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT place, id AS doc_id, n, term, count(*) AS tf
          FROM (SELECT place, id, len(terms) AS n, unnest(terms) AS term
                FROM texts WHERE NOT is_item)
          GROUP BY ALL)),
corpus AS (SELECT count(DISTINCT place) AS size, sum(tf)::BIGINT AS total FROM postings),
scores AS (
    SELECT item_id, place, doc_id,
           sum(floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * size) // total))))::BIGINT
               AS score
    FROM asked JOIN postings USING (term), corpus
    GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
