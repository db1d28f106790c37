-- uses: broker_channel_history, quarterly_look_backs
SELECT month_end_date, flow.unit_holder_id, holder.link_id AS unit_holder_attributes_id,
       flow.product_id, move.policy_id, policy.version_id AS policy_attributes_id, move.broker_id,
       move.consultant_id, move.channel, move.previous_channel, policy.policy_creation_date,
       move.start_date AS transfer_date,
       coalesce(sum(abs(gross_amount)) FILTER (effective_date < move.start_date), 0)::DECIMAL(28,2)
           AS flows_prior_transfer,
       coalesce(sum(abs(gross_amount)) FILTER (effective_date >= move.start_date), 0)::DECIMAL(28,2)
           AS flows_post_transfer
FROM broker_channel_history move
JOIN quarterly_look_backs ON move.start_date BETWEEN back_3 AND month_end_date
JOIN monthly_tx flow ON flow.policy_id = move.policy_id
JOIN policy_attrs policy
  ON policy.policy_id = move.policy_id
 AND effective_date BETWEEN policy.start_date AND policy.end_date
LEFT JOIN dated_links holder
  ON holder.kind = 'unit_holder_attrs' AND holder.unit_holder_id = flow.unit_holder_id
 AND effective_date BETWEEN holder.start_date AND holder.end_date
WHERE move.previous_channel = 'Tied' AND move.channel != 'Tied'
  AND contribution_type IN ('C', 'W') AND effective_date BETWEEN back_12 AND month_end_date
  AND policy_creation_date >= back_6
GROUP BY ALL
