SELECT batch_id AS staged_batch_id, fund_id,
       COLUMNS(* EXCLUDE (batch_id, fund_id, is_valid)) AS "staged_\0",
       count(*) OVER (PARTITION BY batch_id, fund_id) - 1 AS superseded
FROM fund_stage
WHERE is_valid AND fund_id IS NOT NULL
QUALIFY stage_id = max(stage_id) OVER (PARTITION BY batch_id, fund_id)
