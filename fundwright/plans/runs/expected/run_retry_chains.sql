-- uses: run_history_merge
WITH RECURSIVE attempts AS (
    SELECT run_id, run_id AS root_run_id, 1 AS attempt
    FROM run_history_merge
    WHERE retry_of IS NULL OR retry_of NOT IN (SELECT run_id FROM run_history_merge)
    UNION ALL
    SELECT retry.run_id, root_run_id, attempt + 1
    FROM attempts JOIN run_history_merge retry ON retry.retry_of = attempts.run_id)
SELECT run_id, root_run_id, attempt, chain_runs
FROM run_history_merge
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_run_id) AS chain_runs FROM attempts)
USING (run_id)
