WITH credits AS (
    SELECT DISTINCT inflow.*, broker_id
    FROM (SELECT *, row_number() OVER () AS row_id FROM monthly_tx
          WHERE transaction_type IN ('LS', 'DO')) inflow
    JOIN policy_broker USING (policy_id)
    WHERE broker_id IS NOT NULL AND effective_date BETWEEN start_date AND end_date),
totals AS (
    SELECT date_trunc('quarter', effective_date)::DATE AS quarter_start, broker_id,
           coalesce(sum(gross_amount), 0)::DECIMAL(28,2) AS inflows,
           coalesce(sum(gross_amount) FILTER (manco_type = 'MM'), 0)::DECIMAL(28,2) AS mm_inflows,
           count(DISTINCT policy_id) AS policies
    FROM credits
    GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY quarter_start ORDER BY inflows DESC)::INT AS broker_rank
FROM totals
QUALIFY broker_rank <= 10
