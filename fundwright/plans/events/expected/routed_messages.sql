-- uses: parsed_messages
-- The outcome of routing every message, whatever its state.
WITH judged AS (
    SELECT parsed_messages.*,
           CASE WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN incoming_type = 'pipeline_queue_trigger' THEN NULL
                WHEN incoming_type IS DISTINCT FROM 'Microsoft.Storage.BlobCreated'
                THEN 'unknown_type'
                WHEN json_type(event, ['$.subject', '$.data.blobUrl'])
                     IS DISTINCT FROM ['VARCHAR', 'VARCHAR'] THEN 'missing_field'
                WHEN coalesce(route.subject, '') = '' THEN 'no_route'
           END AS reject_reason,
           CASE WHEN reject_reason IS NOT NULL THEN NULL
                WHEN incoming_type = 'pipeline_queue_trigger'
                THEN json_merge_patch(event, '{"eventType": "pipeline_event_trigger"}')
                ELSE json_object(
                    'id', 'I01', 'eventType', 'blob_event_trigger', 'subject', route.subject,
                    'data', {'source_file_name': file_name},
                    'dataVersion', json_extract(event, 'dataVersion'),
                    'metadataVersion', json_extract(event, 'metadataVersion'),
                    'eventTime', json_extract(event, 'eventTime'), 'topic', '/topics/warehouse')
           END::VARCHAR AS payload
    FROM parsed_messages LEFT JOIN lookups route ON route.kind = 'route' AND lookup_key = folder)
SELECT message_id, message_state, enqueued_time, dead_letter_reason, reject_reason,
       payload ->> 'eventType' AS event_type,
       if(json_type(payload, 'subject') = 'VARCHAR', payload ->> 'subject', NULL) AS subject,
       if(json_type(payload, 'eventTime') = 'VARCHAR', payload ->> 'eventTime', NULL) AS event_time,
       if(json_type(payload, '$.data.source_file_name') = 'VARCHAR',
          payload ->> '$.data.source_file_name', NULL) AS source_file_name,
       payload
FROM judged
