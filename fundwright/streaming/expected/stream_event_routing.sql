-- uses: queue_event_routing
SELECT DISTINCT * FROM queue_event_routing
