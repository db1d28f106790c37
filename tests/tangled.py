"""Generate a small fuzzed warehouse with random nulls and frequent id, date and amount collisions.

All data is synthetic, and some of the JSON is intentionally malformed.
"""

import json
import random
from datetime import timedelta

from fundwright.functions.dates import OPEN_END, OPEN_START
from tests.support import make_arrow_table, day, make_entity, instant, write_warehouse

ROWS = {
    "fund_tx": 5000,
    "monthly_tx": 1500,
    "policy_broker": 200,
    "policy_attrs": 160,
    "dated_links": 150,
    "fund_attrs": 30,
    "fund_stage": 150,
    "queue_messages": 500,
    "workspace_logs": 1800,
    "api_extracts": 100,
}
TABLES_WITH_DUPLICATES = (
    "fund_tx",
    "monthly_tx",
    "policy_broker",
    "queue_messages",
    "workspace_logs",
)
ROW_ID_COLUMNS = ("version_id", "link_id", "stage_id", "message_id", "log_id")
NON_NULL_COLUMNS = {
    *ROW_ID_COLUMNS,
    *("policy_id", "kind", "batch_id", "load_action", "queue_name", "message_state"),
    *("loaded_at", "logged_at", "ingested_at", "enqueued_time", "landed_at"),
    *("file_name", "file_text", "monthly_tx.effective_date", "fund_attrs.fund_id"),
    *(f"{t}.start_date" for t in ("policy_broker", "policy_attrs", "fund_attrs")),
    *(f"{t}.end_date" for t in ("policy_broker", "policy_attrs", "fund_attrs")),
}

# Id range per entity kind. The last id of each range has no entity row, producing orphan keys.
ID_RANGES = {
    "policy": range(100, 141),
    "product": range(200, 204),
    "fund": range(300, 315),
    "unit_holder": range(-6, 7),
    "broker": range(500, 509),
    "user": range(600, 605),
    "consultant": range(700, 709),
    "portfolio": range(800, 809),
}
TRANSACTION_TYPES = [
    ("40A", "SW", "SI", "Switches"),
    ("40A", "SW", "SI", "Switches"),
    ("40A", "SW", "SO", "Switches"),
    ("40A", "SW", "SO", None),
    ("40B", "SW", "SI", "Switches"),
    ("10A", "CN", "LS", "Contributions"),
    ("10A", "CN", "LS", "Withdrawals"),
]
NEW_FUND = {"stage_id": -1, "batch_id": "BATCH-01", "is_valid": True, "fund_id": 399}
# Dates on and around the reporting period boundaries.
SAMPLE_DATES = """2022-12-31 2023-12-31 2024-01-01 2024-02-29 2024-03-30 2024-03-31 2024-04-01 2024-06-30
          2024-07-01 2024-09-30 2024-10-01 2024-10-31 2024-11-01 2024-11-30 2024-12-01 2024-12-02
          2024-12-15 2024-12-30 2024-12-31 2025-01-01""".split()
COLUMN_VALUE_CHOICES = {
    "start_date": SAMPLE_DATES + [OPEN_START] * 2,
    "end_date": SAMPLE_DATES + [OPEN_END] * 20,
    "dated_links.start_date": SAMPLE_DATES + [OPEN_START] * 20,
    "dated_links.kind": [
        *("consultant_broker", "consultant_attrs", "consultant_user"),
        *("unit_holder_attrs", "model_funds"),
    ],
    "workspace_logs.kind": ["trace", "trigger_run", "run", "telemetry"],
    "gross_amount": [10, -10, 20, 0, "0.01"],
    "net_amount": [10, 10, -10, -10, 20, -20, -7, 0, "0.01"],
    "policy_transaction_number": ["T1", "T1", "T1", "t1", ""],
    "transaction_sub_type_code": ["40A"] * 6 + ["40B", "10A"],
    "ref_type": ["SW"] * 3 + ["CN"],
    "transaction_type_code": ["SI", "SO", "SI", "SO", "LS"],
    "contribution_type": ["C", "C", "W", "N", "c"],
    "transaction_type": ["LS", "DO", "X", "WD", "LS "],
    "manco_type": ["MM", "TP", "OT"],
    "wrap_fund_name": [
        "N (A)",
        "N (B)",
        "M ( C ) (B)",
        "x) (D)",
        "N (E)",
        ")A(",
        "()",
        "",
        "(A",
    ],
    "back_relation": [
        "Broker Consultant",
        "Senior Broker Consultant ",
        "broker consultant",
    ],
    "channel": ["Tied", "Tied", "Tied", "Bank", "tied", "", "\U0001f600", "￿"],
    "batch_id": ["BATCH-01", "BATCH-01", "BATCH-02", "a b/c", "007"],
    "load_action": [1, 2],
    "is_valid": [True] * 9 + [False],
    "reg28_compliant": [True, False],
    "total_expense_ratio": [0, "0.000001", "-1.5"],
    "asset_manager_number": ["AM0", "AM1", "AM0 "],
    "message_state": ["active", "active", "dead_letter", "Active"],
    "trigger_type": ["CustomEventsTrigger"] * 5 + ["ScheduleTrigger"],
    "run_id": [f"r{n}" for n in range(120)],
    "retry_of": [f"r{n}" for n in range(200)],
    "run_status": [
        "Queued",
        "InProgress",
        "InProgress",
        "Succeeded",
        "Failed",
        "Cancelled",
        "x",
    ],
    **dict.fromkeys(["running_count", "run_limit", "active_messages"], range(8, 16)),
}


def write_fuzzed_warehouse(folder, seed=1):
    generator, tables = _FuzzDataGenerator(seed), {}
    for table, row_count in ROWS.items():
        columns = make_arrow_table(table, []).column_names
        records = [
            {c: generator.value(table, c, n) for c in columns} for n in range(row_count)
        ]
        tables[table] = (
            records + records[::8] if table in TABLES_WITH_DUPLICATES else records
        )
    tables["fund_stage"].append(NEW_FUND)
    return write_warehouse(
        folder, entities=generator.entities(), lookups=generator.lookups(), **tables
    )


class _FuzzDataGenerator(random.Random):
    def value(self, table, column, row_index):
        names = (f"{table}.{column}", column)
        if NON_NULL_COLUMNS.isdisjoint(names) and self.random() < 0.05:
            return None
        if column in ROW_ID_COLUMNS:
            return row_index * 7919 % 10007 * 31 - 50
        if column == "file_name":
            return f"{self.choice('aAé')}{row_index}"
        if column.removesuffix("_id") in ID_RANGES:
            ids = ID_RANGES[column.removesuffix("_id")]
            return ids[0] if self.random() < 0.1 else self.choice(ids)
        if column.endswith(("_at", "_time")):
            start = instant("2024-11-27" if table == "fund_tx" else "2024-10-24 23:30")
            return start + timedelta(
                self.randrange(16) / 2, microseconds=self.randint(-1, 1)
            )
        if column in ("message", "trigger_parameters", "body", "file_text"):
            return getattr(self, column)()
        default = SAMPLE_DATES if column.endswith("_date") else ["a", "a", "A", ""]
        return self.choice(
            next(
                (
                    COLUMN_VALUE_CHOICES[name]
                    for name in names
                    if name in COLUMN_VALUE_CHOICES
                ),
                default,
            )
        )

    def entities(self):
        return [
            make_entity(
                base_id + offset,
                kind,
                self.choice(
                    "ABCD"
                    if kind == "portfolio"
                    else [f"K{base_id}"] * 14 + [None, "K"]
                ),
                db_name=database,
                user_role=self.choice(
                    ["Investment Specialist"] * 4 + ["Analyst", None]
                ),
                manager_code=self.choice(["HOUSE", "HOUSE", "EXT", None]),
            )
            for database, offset in (("warehouse", 0), ("mart", 10_000))
            for kind, ids in ID_RANGES.items()
            for base_id in ids[:-1]
        ]

    def lookups(self):
        dates = [
            day("2023-01-01") + timedelta(n) for n in range(731) if self.random() < 0.8
        ]
        trigger = {"kind": "trigger", "trigger_type": "CustomEventsTrigger"}
        return [
            *(
                (f"type {n}", "tx_type", *codes)
                for n, codes in enumerate(TRANSACTION_TYPES)
            ),
            *(
                {"lookup_key": f"{d}", "kind": "calendar", "full_date": d}
                for d in [None, *dates]
            ),
            *(
                {"lookup_key": key, "kind": "route", "subject": "load"}
                for key in ("raw/", "/")
            ),
            dict(trigger, lookup_key="blank"),
            dict(
                trigger,
                lookup_key="both",
                subject_begins_with="lo",
                subject_ends_with="ad",
            ),
        ]

    def message(self):
        prefixes = [
            "Triggering new event: ",
            "triggering NEW event",
            " Triggering new event",
        ]
        line = self.choice(prefixes) + self.text(self.event()).replace(
            '"', self.choice("'\"")
        )
        return self.choice([line] * 5 + ["lock\nagain", "lock", "", "\n"])

    def trigger_parameters(self):
        return self.text(
            self.fields(TriggerTime="xy", EventPayload=[self.text(self.event())])
        )

    def body(self):
        event = self.fields(
            eventType=["pipeline_queue_trigger", "Microsoft.Storage.BlobCreated"],
            subject=["\U0001f600" * 33 + "raw/a", "x" * 33 + "raw/deep/", "load"],
            eventTime=["t"],
            dataVersion=["1"],
            data=[self.fields(blobUrl=["a/b", "c", "d/"], source_file_name=["s"])],
        )
        return self.choice(
            [self.text(event).encode()] * 12 + [b"", b'{"subject": "\xed\xa0\x80"}']
        )

    def file_text(self):
        dates = ["2024-10-31", "2024-10-30", " 2024-11-01 ", "2024-02-30", "2024-1-1"]
        service_choices = {
            "productCode": ["K200", "K201"],
            "startDate": dates,
            "endDate": dates,
        }
        users = [
            self.fields(
                userRef="UVWXYZ",
                name=[self.fields(given="g", family="f")],
                birthDate=dates,
                services=[
                    [self.fields(**service_choices) for _ in range(self.randrange(3))]
                ],
            )
            for _ in range(self.randrange(6))
        ]
        return self.text(self.fields(users=[users]))

    def event(self):
        times = [f"t{self.randrange(25)}{zone}" for zone in ("Z", "Z", "+00:00")]
        return self.fields(
            eventTime=times, eventType="ab", subject=["load", "load", "Load", ""]
        )

    def fields(self, **choices):
        """Generate a JSON object whose fields are occasionally missing or of the wrong type."""
        invalid_values = [None, 1, True, [], {}, "", " x "]
        present = (name for name in choices if self.random() < 0.96)
        return {
            n: self.choice(choices[n] if self.random() < 0.9 else invalid_values)
            for n in present
        }

    def text(self, document):
        valid_json = json.dumps(document, ensure_ascii=self.random() < 0.5)
        return self.choice(
            [valid_json] * 14
            + [f" \n{valid_json} ", valid_json[:-1], f"[{valid_json}]", valid_json * 2]
        )
