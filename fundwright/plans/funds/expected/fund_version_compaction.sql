WITH versions AS (
    SELECT version_id, fund_id, start_date, end_date,
           struct_pack(*COLUMNS(* EXCLUDE (version_id, batch_id, load_action, fund_id, start_date,
                                           end_date, provider, data_source, hash_key)))
               AS attributes
    FROM fund_attrs),
flagged AS (
    SELECT *, (start_date - lag(end_date) OVER in_order = 1 AND start_date <= end_date
               AND lag(start_date <= end_date) OVER in_order
               AND attributes IS NOT DISTINCT FROM lag(attributes) OVER in_order) IS NOT TRUE
              AS opens_chain
    FROM versions
    WINDOW in_order AS (PARTITION BY fund_id ORDER BY start_date, version_id)),
chains AS (
    SELECT arg_min(version_id, start_date) AS version_id, fund_id, min(start_date) AS start_date,
           arg_max(end_date, start_date) AS end_date, count(*) AS merged_versions, attributes
    FROM (SELECT *, sum(opens_chain::INT) OVER (PARTITION BY fund_id
                                                ORDER BY start_date, version_id) AS chain
          FROM flagged)
    GROUP BY fund_id, chain, attributes)
SELECT * EXCLUDE (attributes), attributes.* FROM chains
