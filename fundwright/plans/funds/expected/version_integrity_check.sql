WITH history (history_table, owner_id, start_date, end_date) AS (
    SELECT 'fund_attrs', fund_id, start_date, end_date FROM fund_attrs
    UNION ALL SELECT 'policy_attrs', policy_id, start_date, end_date FROM policy_attrs
    UNION ALL SELECT 'policy_broker', policy_id, start_date, end_date FROM policy_broker),
stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY history_table, owner_id ORDER BY since) - since AS span
    FROM (SELECT DISTINCT history_table, owner_id, unnest([start_date, end_date + 1]) AS since
          FROM history WHERE start_date <= end_date)),
depths AS (
    SELECT history_table, owner_id, since, span,
           count(*) FILTER (since BETWEEN start_date AND end_date) AS depth
    FROM stretches JOIN history USING (history_table, owner_id)
    GROUP BY ALL),
owners AS (
    SELECT history_table, owner_id, count(*) AS versions,
           count(*) FILTER (end_date < start_date) AS reversed_versions
    FROM history
    GROUP BY ALL)
SELECT owners.*, coalesce(sum(span) FILTER (depth = 0), 0)::BIGINT AS gap_days,
       coalesce(sum(span) FILTER (depth > 1), 0)::BIGINT AS overlap_days
FROM owners LEFT JOIN depths USING (history_table, owner_id)
GROUP BY ALL
HAVING any_value(reversed_versions) + gap_days + overlap_days > 0
