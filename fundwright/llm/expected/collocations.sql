WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[^.,;:!?\n-\r]+')) AS piece
          FROM documents)),
windows AS (
    SELECT lang, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
    FROM pieces),
counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS phrase
          FROM windows)
    WHERE phrase IS NOT NULL
    GROUP BY ALL HAVING f >= 10),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.words, cuts.f AS a, head.f AS l, rest.f AS r,
           ((1000000 * a::HUGEINT * a) // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1),
longer AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM counts WHERE len(words) = 3),
free AS (
    FROM scored ANTI JOIN longer
      ON longer.lang = scored.lang AND longer.words = scored.words AND 100 * f >= 50 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM free JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
