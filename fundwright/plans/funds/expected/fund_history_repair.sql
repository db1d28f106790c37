WITH valid AS (FROM fund_attrs WHERE start_date <= end_date),
winners AS (
    SELECT fund_id, day, max((start_date, version_id))[2] AS winner
    FROM (SELECT fund_id, unnest([start_date, end_date + 1]) AS day FROM valid)
    JOIN valid USING (fund_id)
    WHERE day BETWEEN start_date AND end_date
    GROUP BY fund_id, day
    QUALIFY winner IS DISTINCT FROM lag(winner) OVER (PARTITION BY fund_id ORDER BY day)),
reigns AS (
    SELECT winner, day,
           coalesce(lead(day) OVER (PARTITION BY fund_id ORDER BY day) - 1,
                    (SELECT max(end_date) FROM valid WHERE fund_id = winners.fund_id)) AS last_day
    FROM winners)
SELECT valid.* REPLACE (day AS start_date, last_day AS end_date),
       CASE WHEN day > start_date THEN 'resumed' WHEN last_day < end_date THEN 'shortened'
            WHEN last_day > end_date THEN 'extended' END AS repair
FROM valid JOIN reigns ON version_id = winner
