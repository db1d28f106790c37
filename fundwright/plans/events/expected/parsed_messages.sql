SELECT message_id, message_state, enqueued_time, dead_letter_reason,
       replace(replace(try(decode(body)), '''', '"'), '""""', '""') AS text,
       if(json_valid(text), text, NULL) AS event,
       event ->> 'eventType' AS incoming_type,
       if(json_type(event, 'subject') = 'VARCHAR', (event ->> 'subject')[34:], NULL) AS path,
       if(NOT contains(path, '/'), '/', regexp_extract(path, '(?s).*/')) AS folder,
       if(json_type(event, '$.data.blobUrl') = 'VARCHAR',
          split(event ->> '$.data.blobUrl', '/')[-1], NULL) AS file_name
FROM queue_messages
