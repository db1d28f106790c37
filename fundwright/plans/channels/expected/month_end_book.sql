WITH month_ends AS (
    SELECT max(full_date) AS month_end FROM lookups WHERE kind = 'calendar'
    GROUP BY last_day(full_date)),
channels AS (
    SELECT month_end, term.broker_id, attrs.channel
    FROM month_ends
    JOIN dated_links term ON month_end BETWEEN term.start_date AND term.end_date
    JOIN dated_links attrs
      ON attrs.consultant_id = term.consultant_id
     AND month_end BETWEEN attrs.start_date AND attrs.end_date
    WHERE term.kind = 'consultant_broker' AND contains(term.back_relation, 'Broker Consultant')
      AND attrs.kind = 'consultant_attrs' AND attrs.channel IS NOT NULL)
SELECT month_end, channel, count(DISTINCT policy_id) AS policies,
       count(DISTINCT broker_id) AS brokers
FROM month_ends
JOIN policy_broker ON month_end BETWEEN start_date AND end_date
LEFT JOIN channels USING (month_end, broker_id)
GROUP BY ALL
