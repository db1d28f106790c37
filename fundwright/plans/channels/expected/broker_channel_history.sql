-- uses: warehouse_entities
WITH assigned AS (
    SELECT a.policy_id, a.broker_id, known.entity_id AS consultant_id, a.start_date, a.end_date,
           attrs.channel
    FROM policy_broker a
    JOIN dated_links link
      ON link.kind = 'consultant_broker' AND link.broker_id = a.broker_id
     AND contains(link.back_relation, 'Broker Consultant')
     AND a.start_date BETWEEN link.start_date AND link.end_date
    LEFT JOIN warehouse_entities known
      ON known.kind = 'consultant' AND known.entity_id = link.consultant_id
    LEFT JOIN dated_links attrs
      ON attrs.kind = 'consultant_attrs' AND attrs.consultant_id = known.entity_id
     AND a.start_date BETWEEN attrs.start_date AND attrs.end_date
    WHERE a.policy_id IN (SELECT entity_id FROM warehouse_entities WHERE kind = 'policy')
      AND a.broker_id IN (SELECT entity_id FROM warehouse_entities WHERE kind = 'broker'))
SELECT DISTINCT *, lag(channel) OVER in_order AS previous_channel
FROM assigned
WINDOW in_order AS (
    PARTITION BY policy_id
    ORDER BY start_date, broker_id, consultant_id NULLS FIRST, channel NULLS FIRST, end_date)
