-- uses: emitted_events, trigger_run_events, event_triggers
SELECT timezone('Europe/Berlin', emitted_at)::DATE AS log_day, subject, count(*) AS emitted,
       count(*) FILTER (runs = 0) AS missed, count(*) FILTER (runs > 1) AS doubled,
       avg((runs > 0)::INT) AS pass_rate
FROM (SELECT event_time, subject, emitted_at, count(DISTINCT log_id) AS runs
      FROM emitted_events LEFT JOIN trigger_run_events USING (event_time, subject)
      GROUP BY ALL)
WHERE subject IN (SELECT subject FROM event_triggers)
GROUP BY ALL
