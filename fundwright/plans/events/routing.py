"""Route queue messages to outgoing events. Supports batch and streaming DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundwright.functions.json_text import (
    normalize_quotes,
    get_raw_field,
    get_string_field,
    decode_utf8,
    with_json_object,
    with_string_replaced,
)
from fundwright.functions.text import (
    extract_file_name,
    extract_directory,
    string_literal,
)
from fundwright.operators.intermediate import broadcast_if_small

OUTCOME_COLUMNS = (
    "reject_reason",
    "event_type",
    "subject",
    "event_time",
    "source_file_name",
    "payload",
)

# Fields copied unchanged from a file event to the outgoing payload.
_COPIED_FIELDS = ("dataVersion", "metadataVersion", "eventTime")


@dataclass(frozen=True)
class RoutingRules:
    """Configuration for the two routed message types and their outgoing event types."""

    topic: str
    queue_type: str = "pipeline_queue_trigger"
    retagged_type: str = "pipeline_event_trigger"
    file_type: str = "Microsoft.Storage.BlobCreated"
    reshaped_type: str = "blob_event_trigger"
    reshaped_id: str = "I01"
    # The prefix is stripped by length, without checking that it matches.
    file_subject_prefix: str = "/blobServices/default/containers/"


def parse_message_bodies(messages: DataFrame) -> DataFrame:
    """Add `text` (`body` with normalized quotes) and `event` (the parsed JSON, or null).

    Producers use single quotes and encode empty strings as four quotes. Quotes are replaced
    unconditionally, so an apostrophe inside a value makes the message unparseable.
    """
    normalized_expr = f"replace({normalize_quotes(decode_utf8('body'))}, repeat('\"', 4), repeat('\"', 2))"
    return with_json_object(
        messages.selectExpr("*", f"{normalized_expr} AS text"), "event", "text"
    )


def with_route(events: DataFrame, routes: DataFrame, rules: RoutingRules) -> DataFrame:
    """Extract `file_name` and `folder` from each parsed `event` and look up the folder's `route`.

    `routes` is a config table. Folders must match exactly, so a route does not cover subfolders.
    """
    with_path = events.selectExpr(
        "*",
        f"substring({get_string_field('event', 'subject')}, {len(rules.file_subject_prefix) + 1})"
        " AS _path",
        f"{extract_file_name(get_string_field('event', 'data.blobUrl'))} AS file_name",
    )
    with_folder = with_path.selectExpr(
        "* EXCEPT (_path)", f"{extract_directory('_path')} AS folder"
    )
    route_lookup = routes.filter("subject != ''").selectExpr(
        "lookup_key AS folder", "subject AS route"
    )
    return with_folder.join(broadcast_if_small(route_lookup), "folder", "left")


def has_type(event_type: str) -> str:
    """Return a null-safe SQL predicate that checks the type of the parsed `event`."""
    return (
        f"({get_string_field('event', 'eventType')} <=> {string_literal(event_type)})"
    )


def route_messages(
    messages: DataFrame, routes: DataFrame, rules: RoutingRules
) -> DataFrame:
    """Add `OUTCOME_COLUMNS`: the outgoing event, or only `reject_reason` for rejected messages.

    Queue triggers get a new event type; the rest of their normalized text is unchanged. File
    events get a new payload, with the folder's route as the subject.
    """
    events = with_route(parse_message_bodies(messages), routes, rules).selectExpr(
        "*",
        f"{has_type(rules.queue_type)} AS is_trigger",
        f"{has_type(rules.file_type)} AS is_file",
    )
    reason_expr = """CASE WHEN event IS NULL THEN 'unreadable'
                     WHEN is_trigger THEN NULL
                     WHEN NOT is_file THEN 'unknown_type'
                     WHEN folder IS NULL OR file_name IS NULL THEN 'missing_field'
                     WHEN route IS NULL THEN 'no_route'
                END AS reject_reason"""
    validated = events.selectExpr("*", reason_expr)
    trigger_exprs = _retagged_event_exprs(rules)
    file_exprs = _file_event_exprs(rules)
    output_exprs = (
        f"IF(reject_reason IS NULL, IF(is_trigger, {trigger_exprs[c]}, {file_exprs[c]}), NULL) AS {c}"
        for c in OUTCOME_COLUMNS[1:]
    )
    return validated.selectExpr(*messages.columns, "reject_reason", *output_exprs)


def _retagged_event_exprs(rules: RoutingRules) -> dict[str, str]:
    return {
        "event_type": string_literal(rules.retagged_type),
        "subject": get_string_field("event", "subject"),
        "event_time": get_string_field("event", "eventTime"),
        "source_file_name": get_string_field("event", "data.source_file_name"),
        "payload": with_string_replaced("text", "eventType", rules.retagged_type),
    }


def _file_event_exprs(rules: RoutingRules) -> dict[str, str]:
    new_type = string_literal(rules.reshaped_type)
    copied_fields = ", ".join(
        f"""',"{name}":', {get_raw_field("event", "text", name)}"""
        for name in _COPIED_FIELDS
    )
    envelope = f"""struct(
        {string_literal(rules.reshaped_id)} AS id, {new_type} AS eventType, route AS subject,
        struct(file_name AS source_file_name) AS data, {string_literal(rules.topic)} AS topic)"""
    json_prefix = f"trim(TRAILING '}}' FROM to_json({envelope}))"
    return {
        "event_type": new_type,
        "subject": "route",
        "event_time": get_string_field("event", "eventTime"),
        "source_file_name": "file_name",
        "payload": f"concat({json_prefix}, {copied_fields}, '}}')",
    }
