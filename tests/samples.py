"""Builders for synthetic queue messages, log records and settings used in tests."""

import json

from tests.support import make_df, log


def message(message_id, body, enqueued_time="2024-10-30", state="active", queue="main"):
    return (
        message_id,
        queue,
        state,
        enqueued_time,
        None,
        body.encode() if isinstance(body, str) else body,
    )


def make_file_event(path, **fields):
    event = {
        "eventType": "Microsoft.Storage.BlobCreated",
        "subject": f"/blobServices/default/containers/{path}",
        "data": {"blobUrl": f"https://store.invalid/{path}"},
    }
    return json.dumps(event | fields)


def make_routes_df(subjects):
    return make_df("lookup_key string, subject string", subjects.items())


def make_triggers_df():
    return make_df(
        "lookups",
        [{"trigger_type": "CustomEventsTrigger", "subject_ends_with": "load"}],
    )


def trace(log_id, logged_at, event_time, subject="load"):
    event = {"eventTime": event_time, "eventType": "file", "subject": subject}
    event_repr = str(event).replace('"', "\\u0022")
    return log(
        log_id, "trace", logged_at, message=f"Triggering new event: {event_repr}"
    )


def trigger_run(log_id, logged_at, event_time, subject="load"):
    event = json.dumps(
        {"eventTime": event_time, "eventType": "file", "subject": subject}
    )
    parameters = json.dumps({"TriggerTime": f"fired {log_id}", "EventPayload": event})
    return log(
        log_id,
        "trigger_run",
        logged_at,
        trigger_type="CustomEventsTrigger",
        trigger_parameters=parameters,
    )


def status(log_id, logged_at, run_id, run_status, **fields):
    return log(log_id, "run", logged_at, run_id=run_id, run_status=run_status, **fields)
