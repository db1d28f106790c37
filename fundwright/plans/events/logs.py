"""Parse events from the logs, both as emitted by the handler and as received by triggers.

Malformed lines are kept with a `reject_reason` instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fundwright.functions.json_text import (
    normalize_quotes,
    evaluate_once,
    get_string_field,
    with_json_object,
)
from fundwright.sources.warehouse import filter_by_kind

# Events have no usable ID, so these two strings, compared verbatim, form the composite key.
EVENT_KEY = ["event_time", "subject"]

_IS_EVENT_TRIGGER = "trigger_type = 'CustomEventsTrigger'"
_EVENT_FIELDS = {
    "event_time": get_string_field("event", "eventTime"),
    "event_type": get_string_field("event", "eventType"),
    "subject": get_string_field("event", "subject"),
}


def parse_trace_events(logs: DataFrame) -> DataFrame:
    """Parse events from the handler's trace lines, where they are logged with single quotes."""
    # This pattern is case-insensitive for ASCII letters only, unlike `lower`.
    lines = filter_by_kind(logs, "trace").filter(
        "message RLIKE '^(?i)Triggering new event'"
    )
    # Without an opening brace this returns the whole line, which also fails to parse as an object.
    json_expr = normalize_quotes("substring(message, instr(message, '{'))")
    parsed = with_json_object(
        lines.selectExpr("*", f"{json_expr} AS text"), "event", "text"
    )
    return _validate_required_strings(parsed, ["log_id", "logged_at"], _EVENT_FIELDS)


def parse_trigger_run_events(logs: DataFrame) -> DataFrame:
    """Parse the event from each event trigger run, where it is logged as double-encoded JSON."""
    runs = filter_by_kind(logs, "trigger_run").filter(_IS_EVENT_TRIGGER)
    params = with_json_object(runs, "parameters", "trigger_parameters")
    payloads = params.selectExpr(
        "*", f"{get_string_field('parameters', 'EventPayload')} AS text"
    )
    fields = {
        "trigger_time": get_string_field("parameters", "TriggerTime"),
        **_EVENT_FIELDS,
    }
    parsed = with_json_object(payloads, "event", "text")
    return _validate_required_strings(parsed, ["log_id", "logged_at", "run_id"], fields)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Drop rejected rows from the output of `parse_trace_events` or `parse_trigger_run_events`."""
    return events.filter("reject_reason IS NULL").drop("reject_reason")


def union_trace_and_run_events(logs: DataFrame) -> DataFrame:
    """Union the parsed trace events and trigger run events, distinguished by `is_run`.

    Grouping by `EVENT_KEY` matches the two sides without a join that could fan out on duplicates.
    """
    traces = parse_trace_events(logs).selectExpr("*", "false AS is_run")
    runs = parse_trigger_run_events(logs).selectExpr("*", "true AS is_run")
    return runs.unionByName(traces, allowMissingColumns=True)


def event_triggers(triggers: DataFrame) -> DataFrame:
    """Return the event triggers, each with the single `subject` it subscribes to."""
    return triggers.filter(_IS_EVENT_TRIGGER).selectExpr(
        "concat_ws('', subject_begins_with, subject_ends_with) AS subject",
        "runtime_state",
    )


def _validate_required_strings(
    df: DataFrame, passthrough_columns: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
    is_complete = " AND ".join(f"found.{name} IS NOT NULL" for name in fields)
    return evaluate_once(
        df, "found", f"IF(event IS NULL, NULL, struct({fields_sql}))"
    ).selectExpr(
        *passthrough_columns,
        *(f"IF({is_complete}, found.{name}, NULL) AS {name}" for name in fields),
        f"""CASE WHEN found IS NULL THEN 'unreadable' WHEN NOT ({is_complete}) THEN 'missing_field'
            END AS reject_reason""",
    )
