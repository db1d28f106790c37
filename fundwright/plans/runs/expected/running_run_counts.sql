-- uses: run_states
SELECT as_of, count(*) FILTER (as_of < stale_at) AS running_runs,
       count(*) FILTER (as_of >= stale_at) AS stale_runs
FROM (SELECT TIMESTAMPTZ '2024-10-25 00:00:00+00' + to_hours(h) AS as_of FROM range(1, 169) t (h))
LEFT JOIN (FROM run_states WHERE run_status IN ('Queued', 'InProgress'))
  ON logged_at <= as_of AND as_of < coalesce(superseded_at, 'infinity')
GROUP BY ALL
