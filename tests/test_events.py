import csv
import json
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from fundwright.functions.json_text import MAX_DEPTH
from fundwright.plans.events.logs import parse_trace_events, parse_trigger_run_events
from fundwright.plans.events.outbox import Outbox
from fundwright.plans.events.reconciliation import ReconciliationReports
from fundwright.plans.events.routing import RoutingRules, route_messages
from fundwright.plans.events.telemetry import TelemetryLog
from tests.samples import (
    make_file_event,
    message,
    make_routes_df,
    trace,
    trigger_run,
    make_triggers_df,
)
from tests.support import (
    configured,
    day,
    make_df,
    instant,
    log,
    rows,
    stopping_before_commit,
)

RULES = RoutingRules("/topic")


def test_messages_are_routed_or_rejected_with_reason():
    # Synthetic message bodies, several of them intentionally malformed.
    queue_template = "{'eventType': 'pipeline_queue_trigger', 'subject': 7, 'note': '''', 'origin': %s}"
    expected_reasons = {
        queue_template
        % "{'eventType': 'pipeline_queue_trigger', 'n': [1, null]}": None,
        make_file_event("raw/funds/a.csv", dataVersion=2): None,
        make_file_event("raw/funds/2024/a.csv"): "no_route",
        make_file_event("raw/silent/a.csv"): "no_route",
        make_file_event("raw/funds/a.csv", data={"blobUrl": 5}): "missing_field",
        make_file_event("raw/funds/o'brien.csv"): "unreadable",
        make_file_event("raw/funds/a.csv") + " and more": "unreadable",
        '{"EventType": "pipeline_queue_trigger"}': "unknown_type",
        b'{"eventType": "pipeline_queue_trigger", "name": "\xe9"}': "unreadable",
        "[]": "unreadable",
        None: "unreadable",
    }
    messages_df = make_df(
        "queue_messages", [message(n, body) for n, body in enumerate(expected_reasons)]
    )
    routed_df = route_messages(
        messages_df, make_routes_df({"raw/funds/": "load", "raw/silent/": ""}), RULES
    )
    results = rows(routed_df, "message_id", "reject_reason", "subject", "payload")
    assert [row[1] for row in results] == list(expected_reasons.values())
    assert {row[2:] for row in results[2:]} == {(None, None)}
    assert [row[2] for row in results[:2]] == [None, "load"]
    assert json.loads(results[0][3]) == {
        "eventType": "pipeline_event_trigger",
        "subject": 7,
        "note": "",
        "origin": {"eventType": "pipeline_queue_trigger", "n": [1, None]},
    }
    assert json.loads(results[1][3]) == {
        "id": "I01",
        "eventType": "blob_event_trigger",
        "subject": "load",
        "data": {"source_file_name": "a.csv"},
        "dataVersion": 2,
        "metadataVersion": None,
        "eventTime": None,
        "topic": "/topic",
    }


def test_event_type_rewrite_preserves_other_fields_regardless_of_session_config():
    # Synthetic message bodies. @ is a placeholder for the last top-level eventType field.
    old_field, new_field = (
        f'"eventType": "pipeline_{kind}_trigger"' for kind in ("queue", "event")
    )
    templates = [
        '{"a": 1e400, "b": 1.0, "c": %s, "d": "\\ud800x", @}' % ("123456" * 7),
        '{"eventType": "earlier", "twice": 1, "twice": 2, @ , "é🙂": "}{\\"\\\\"}',
        ' {"in": {%s}, @, "list": [{%s}], "text": "\\"eventType\\": \\"x\\""}\n'
        % (old_field, old_field),
        '{"long": "%s", @}' % ("x\\n" * 11_000_000),
        '{@, "number": %s}' % ("9" * 1100),
        '{@, "deep": %s}' % ("[" * (MAX_DEPTH - 1) + "]" * (MAX_DEPTH - 1)),
    ]
    bodies = [template.replace("@", old_field) for template in templates]
    too_deep_body = bodies[-1].replace("[]", "[[]]")
    bodies += ['{"event\\u0054ype"\t:"pipeline\\u005Fqueue_trigger"}', too_deep_body]
    messages_df = make_df(
        "queue_messages", [message(n, body) for n, body in enumerate(bodies)]
    )
    with configured({"spark.sql.variant.allowDuplicateKeys": "false"}):
        routed_df = route_messages(messages_df, make_routes_df({}), RULES)
        results = rows(
            routed_df.selectExpr("message_id", "nvl(reject_reason, payload) AS outcome")
        )
    expected = [
        template.replace("@", new_field)
        for template in [*templates, "{@}", "unreadable"]
    ]
    assert [n for (n, outcome), text in zip(results, expected) if outcome != text] == []


def test_deep_nesting_in_extracted_fields_does_not_fail_job():
    # Synthetic message bodies.
    depth = MAX_DEPTH - 1
    json_prefix = make_file_event("raw/funds/a.csv").rstrip()[:-1]
    expected_reasons = {
        "eventType": "unknown_type",
        "subject": "missing_field",
        "eventTime": None,
    }
    nested_values = ["[" * depth + "]" * depth, '{"a":' * depth + "1" + "}" * depth]
    bodies = [
        f'{json_prefix}, "{name}": {value}}}'
        for value in nested_values
        for name in expected_reasons
    ] * 10
    messages_df = make_df(
        "queue_messages", [message(n, body) for n, body in enumerate(bodies)]
    )
    routed_df = route_messages(
        messages_df, make_routes_df({"raw/funds/": "load"}), RULES
    )
    results = rows(
        routed_df.selectExpr("message_id", "reject_reason", "payload AS written")
    )
    assert [reason for _, reason, _ in results] == [*expected_reasons.values()] * 20
    assert nested_values[0] in results[2][2] and nested_values[1] in results[5][2]


def test_large_message_is_routed_unless_it_exceeds_variant_size_limit(spark):
    # Synthetic message bodies of 30 MiB and 135 MiB.
    json_prefix = make_file_event("raw/funds/a.csv").removesuffix("}")
    body = F.concat(
        F.lit(f'{json_prefix}, "note": "'), F.expr("repeat('x', id << 20)"), F.lit('"}')
    )
    messages_df = spark.range(30, 136, 105, 1).select(
        "id", body.cast("binary").alias("body")
    )
    routed_df = route_messages(
        messages_df, make_routes_df({"raw/funds/": "load"}), RULES
    )
    assert rows(routed_df.select("id", "reject_reason")) == [
        (30, None),
        (135, "unreadable"),
    ]


def test_transformed_event_copies_fields_verbatim():
    # Synthetic message bodies. For duplicate keys, only the last top-level occurrence is used.
    values = [
        "1e400",
        "123456" * 7,
        "1.50",
        '"\\ud800x"',
        '"1.0"',
        "null",
        "true",
        "[]",
    ]
    values += [
        '{"dataVersion": [1, {"é🙂": "],}"}], "b": -0.0}',
        '["dataVersion", "\\"", 1E-999]',
    ]
    fields_template = (
        '"dataVersion": 0, "data\\u0056ersion" :\n%s , "in": [{"dataVersion": 3}], '
    )
    json_prefix = make_file_event("raw/funds/a.csv").rstrip()[:-1]
    bodies = [
        f'{json_prefix}, {fields_template % value}"eventTime": {value}}}'
        for value in values
    ]
    messages_df = make_df(
        "queue_messages", [message(n, body) for n, body in enumerate(bodies)]
    )
    routed_df = route_messages(
        messages_df, make_routes_df({"raw/funds/": "load"}), RULES
    )
    results = rows(routed_df.selectExpr("message_id", "payload AS written"))
    for value, (_, payload) in zip(values, results, strict=True):
        expected_suffix = (
            f',"dataVersion":{value},"metadataVersion":null,"eventTime":{value}}}'
        )
        assert (
            payload.endswith(expected_suffix)
            and json.loads(payload)["topic"] == "/topic"
        )


def test_outbox_is_idempotent_across_restarts_and_replays(spark, tmp_path):
    routable = make_file_event("raw/funds/a.csv")
    unroutable = make_file_event("raw/other/a.csv")
    pending = [message(1, routable), message(1, routable), message(2, unroutable)]
    dead_letters = [
        message(n, body, state="dead_letter")
        for n, body in ((3, routable), (3, routable), (4, unroutable))
    ]
    messages_df = make_df("queue_messages", pending + dead_letters)
    active_run = log(1, "run", "2024-10-31 12:00", run_id="r", run_status="Queued")
    outbox = Outbox(spark, tmp_path, make_routes_df({"raw/funds/": "load"}), RULES)
    telemetry = TelemetryLog(spark, tmp_path / "telemetry", "Europe/Berlin")
    drain_args = (
        messages_df,
        make_df("workspace_logs", [active_run]),
        telemetry,
        0,
        instant("2024-11-01"),
    )

    with stopping_before_commit("routed"):
        outbox.drain(*drain_args)
    for _ in range(2):
        outbox.drain(*drain_args)
        outbox.replay_dead_letters(messages_df)
    assert rows(outbox.events(), "message_id") == [(1,), (1,), (3,)]
    assert rows(outbox.rejects()) == [(2, "no_route", unroutable.encode())]
    assert rows(outbox.dead_letters.read(), "message_id", "reject_reason") == [
        (4, "no_route")
    ]
    assert rows(telemetry.read()) == [
        (day("2024-11-01"), "2024-11-01 01:00:00", 1, 0, 2, True)
    ]


def test_malformed_log_lines_are_rejected_with_reason():
    # Synthetic log lines, most of them intentionally malformed.
    event_template = "{'eventTime': 't', 'eventType': 'e', 'subject': %s}"
    lines = [
        "TRIGGERING new event: " + event_template % "' s '",
        "Triggering new event: " + event_template % "1",
        "Triggering new event: " + event_template % "None",
        "Triggering new event: None",
        " Triggering new event: " + event_template % "'s'",
    ]
    traces = [
        log(n, "trace", "2024-10-30", message=line) for n, line in enumerate(lines)
    ]
    envelopes = [
        '{"EventPayload": "{}"}',
        '{"EventPayload": {}}',
        '{"EventPayload": "[]"}',
        None,
    ]
    runs = [
        trigger_run(n, "2024-10-30", "t") | {"trigger_parameters": envelope}
        for n, envelope in enumerate(envelopes)
    ]
    logs_df = make_df("workspace_logs", traces + runs)
    assert rows(parse_trace_events(logs_df), "log_id", "subject", "reject_reason") == [
        (0, " s ", None),
        (1, None, "missing_field"),
        (2, None, "unreadable"),
        (3, None, "unreadable"),
    ]
    rejected = rows(parse_trigger_run_events(logs_df), "log_id", "reject_reason")
    assert [reason for _, reason in rejected] == ["missing_field"] + ["unreadable"] * 3


def test_daily_report_is_sorted_csv_and_rerun_overwrites_partition(
    spark, tmp_path, as_if_large
):
    noon = "2024-10-30 12:00"
    logs = [
        trace(1, noon, 'c, "quoted"'),
        trace(2, "2024-10-29 23:30", "b"),
        trace(3, noon, "a"),
        trace(4, "2024-10-29 23:29:59.999999", "too early"),
        trace(5, noon, "a", subject="unheard"),
        log(6, "trace", noon, message="Triggering new event: None"),
        trigger_run(7, noon, "a"),
        trigger_run(8, "2024-10-30 23:30", "a"),
        trigger_run(9, noon, "B"),
    ]
    reports = ReconciliationReports(spark, tmp_path)

    def publish(records, as_of):
        logs_df = make_df("workspace_logs", records)
        reports.publish(logs_df, make_triggers_df(), instant(as_of), "Europe/Berlin")

    def read_report_lines(report_date):
        lines = []
        for uri in sorted(reports.reports.read().inputFiles()):
            if f"day={report_date}" in uri:
                header, *body = csv.reader(
                    Path(urlparse(uri).path).read_text().splitlines()
                )
                assert header == [
                    "eventTime",
                    "triggerTime",
                    "eventType",
                    "subject",
                    "Passed",
                ]
                lines += [(line[0], line[1], line[4]) for line in body]
        return lines

    publish(logs, "2024-10-30 01:00")
    publish(logs, "2024-10-30 23:30")
    assert read_report_lines("2024-10-31") == [
        ("a", "fired 7", "true"),
        ("a", "fired 8", "true"),
        ("b", "", "false"),
        ('c, "quoted"', "", "false"),
    ]
    assert rows(reports.unreadable.read(), "log_id", "reject_reason") == [
        (6, "unreadable")
    ]
    publish([], "2024-10-30 23:30")
    assert read_report_lines("2024-10-31") == []
    assert rows(reports.reports.read(), "day", "eventTime") == [
        (day("2024-10-30"), "b"),
        (day("2024-10-30"), "too early"),
    ]


def test_telemetry_samples_are_appended_to_daily_partition(spark, tmp_path):
    telemetry = TelemetryLog(spark, tmp_path, "Europe/Berlin")
    for n, logged_at in enumerate(["2024-10-27 00:30:00.9", "2024-10-27 01:30:00"]):
        telemetry.append(
            make_df(
                "workspace_logs", [log(n, "telemetry", logged_at, running_count=n)]
            ),
            logged_at,
        )
    assert rows(
        telemetry.read(), "time_generated", "running_count", "run_limit", "is_deferred"
    ) == [
        ("2024-10-27 02:30:00", 0, None, False),
        ("2024-10-27 02:30:00", 1, None, False),
    ]
    headers = {
        path.read_text().split()[0]
        for path in tmp_path.glob("log_day=2024-10-27/*/*.csv")
    }
    assert headers == {"TimeGenerated,RunningPipelines,PipelineLimit,ActiveMessages"}
