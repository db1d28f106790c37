SELECT * FROM fund_stage WHERE batch_id != 'BATCH-01'
