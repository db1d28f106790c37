-- uses: warehouse_entities
SELECT DISTINCT desk.user_id AS investment_specialist_id, desk.channel AS specialist_channel,
       desk.consultant_id, term.broker_id,
       EXISTS (FROM warehouse_entities WHERE kind = 'broker' AND entity_id = term.broker_id)
           AS broker_known,
       term.start_date, term.end_date
FROM dated_links desk
JOIN dated_links term USING (consultant_id)
WHERE desk.kind = 'consultant_user' AND term.kind = 'consultant_broker'
  AND contains(term.back_relation, 'Broker Consultant')
  AND desk.consultant_id IN (SELECT entity_id FROM warehouse_entities WHERE kind = 'consultant')
  AND desk.user_id IN (SELECT entity_id FROM warehouse_entities
                       WHERE kind = 'user' AND user_role = 'Investment Specialist')
