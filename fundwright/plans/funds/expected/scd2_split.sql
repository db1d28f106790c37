-- uses: patched_versions
SELECT version_id AS follows, batch_id, 1::SMALLINT AS load_action,
       * EXCLUDE (version_id, batch_id, staged_effective_date, staged_provider, staged_data_source,
                  effect)
         REPLACE (staged_effective_date AS start_date,
                  coalesce(staged_provider, provider) AS provider,
                  coalesce(staged_data_source, data_source) AS data_source)
FROM patched_versions
WHERE effect = 'split'
