SELECT kind, entity_id, count(*) AS legs
FROM (SELECT unnest(['policy', 'fund']) AS kind, unnest([policy_id, fund_id]) AS entity_id
      FROM fund_tx)
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM fund_tx)
