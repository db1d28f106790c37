-- uses: patched_versions
SELECT version_id, batch_id, 2::SMALLINT AS load_action,
       * EXCLUDE (version_id, batch_id, staged_effective_date, staged_provider, staged_data_source,
                  effect)
FROM patched_versions
WHERE effect = 'correct'
