-- uses: parsed_messages
SELECT DISTINCT message_id, folder, file_name, nullif(subject, '') AS route
FROM parsed_messages LEFT JOIN lookups ON kind = 'route' AND lookup_key = folder
WHERE message_state = 'active' AND incoming_type = 'Microsoft.Storage.BlobCreated'
