SELECT concat(subject_begins_with, subject_ends_with) AS subject, runtime_state
FROM lookups
WHERE kind = 'trigger' AND trigger_type = 'CustomEventsTrigger'
