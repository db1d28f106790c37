-- uses: running_run_counts
SELECT running_runs AS running_count FROM running_run_counts WHERE as_of = '2024-11-01 00:00:00+00'
