WITH split AS (
    SELECT row_number() OVER () AS place, doc_id, body,
           regexp_extract_all(body, '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')]
               AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
windows AS (
    SELECT place, start, count(*) OVER (PARTITION BY place, one, two, three) AS copies
    FROM (SELECT place, generate_subscripts(words, 1) AS start, unnest(words) AS one,
                 unnest(words[2:]) AS two, unnest(words[3:]) AS three
          FROM split)
    WHERE three IS NOT NULL),
repeats AS (
    SELECT place, count(DISTINCT start + step) AS covered
    FROM windows, range(3) AS steps (step) WHERE copies > 1 GROUP BY place),
measured AS (
    SELECT *, len(words) AS n_words,
           length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len([w FOR w IN words IF regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]')]) AS lettered,
           len([l FOR l IN lines IF regexp_matches(l, '^[ \t]*[-*•]')]) AS bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS ellipses
    FROM split LEFT JOIN repeats USING (place))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * lettered >= 80 * n_words
           AND 100 * n_dup_lines <= 30 * len(lines)
           AND 100 * bullets <= 90 * len(lines)
           AND 100 * ellipses <= 30 * len(lines) AS kept
FROM measured
