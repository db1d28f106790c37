"""Reports on queue backlog, dead letters and trigger coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundwright.functions.json_text import (
    get_string_field,
    decode_utf8,
    with_json_object,
)
from fundwright.operators.grouping import aggregate
from fundwright.plans.events.logs import event_triggers
from fundwright.plans.events.routing import (
    RoutingRules,
    has_type,
    parse_message_bodies,
    route_messages,
    with_route,
)


def active_messages(messages: DataFrame) -> DataFrame:
    """Return the message deliveries that are waiting to be processed."""
    return messages.filter("message_state = 'active'")


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the message deliveries that were dead-lettered."""
    return messages.filter("message_state = 'dead_letter'")


def queue_depth(messages: DataFrame) -> DataFrame:
    """Return each queue's active and dead-letter counts and its oldest active enqueue time."""
    message_states = messages.select(
        "message_id", "queue_name", "message_state", "enqueued_time"
    )
    return aggregate(
        message_states.distinct(),
        ["queue_name"],
        active_messages="count_if(message_state = 'active')",
        dead_letter_messages="count_if(message_state = 'dead_letter')",
        oldest_active="min(IF(message_state = 'active', enqueued_time, NULL))",
    )


def dead_letter_report(messages: DataFrame) -> DataFrame:
    """Return each dead-lettered message, with its subject if the body is `readable` as is."""
    decoded = dead_letters(messages).selectExpr("*", f"{decode_utf8('body')} AS text")
    parsed = with_json_object(decoded, "event", "text").selectExpr(
        "message_id",
        "queue_name",
        "enqueued_time",
        "dead_letter_reason",
        f"{get_string_field('event', 'subject')} AS subject",
    )
    return parsed.distinct().selectExpr("*", "subject IS NOT NULL AS readable")


def get_pending_files(
    messages: DataFrame, routes: DataFrame, rules: RoutingRules
) -> DataFrame:
    """Return each pending file event's folder, file name and route (null if not yet configured)."""
    events = parse_message_bodies(active_messages(messages)).filter(
        has_type(rules.file_type)
    )
    routed = with_route(events, routes, rules)
    return routed.select("message_id", "folder", "file_name", "route").distinct()


def subject_coverage(
    messages: DataFrame, routes: DataFrame, triggers: DataFrame, rules: RoutingRules
) -> DataFrame:
    """Count the routes, triggers and active messages for each subject.

    `unheard` flags subjects that have active messages but no started trigger, so no run would start.
    """
    routed = route_messages(
        active_messages(messages).select("message_id", "body"), routes, rules
    )
    subject_refs = routed.select("subject", "message_id")
    for config_df in (
        routes.selectExpr("subject", "true AS is_route"),
        event_triggers(triggers).selectExpr(
            "subject", "runtime_state <=> 'Started' AS is_started"
        ),
    ):
        subject_refs = subject_refs.unionByName(config_df, allowMissingColumns=True)
    counts = aggregate(
        subject_refs.filter("subject != ''"),
        ["subject"],
        route_count="count(is_route)",
        trigger_count="count(is_started)",
        started_count="count_if(is_started)",
        waiting_messages="count(DISTINCT message_id)",
    )
    return counts.selectExpr(
        "*", "waiting_messages > 0 AND started_count = 0 AS unheard"
    )
