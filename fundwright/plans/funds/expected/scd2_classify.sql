-- uses: patched_versions
SELECT batch_id, fund_id, version_id, effect FROM patched_versions
