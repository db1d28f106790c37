"""Batch jobs that write routed events to an outbox for publishing."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample
from fundwright.plans.events.queues import active_messages, dead_letters
from fundwright.plans.events.routing import (
    OUTCOME_COLUMNS,
    RoutingRules,
    route_messages,
)
from fundwright.plans.events.telemetry import TelemetryLog, sample_load_metrics
from fundwright.sources.tables import Table

_ROUTED_SCHEMA = """message_id bigint, enqueued_time timestamp, reject_reason string, event_type string,
             subject string, event_time string, source_file_name string, payload string,
             body binary, destination string"""
_DEAD_LETTER_SCHEMA = (
    "message_id bigint, reject_reason string, body binary, dead_letter_reason string"
)


class Outbox:
    """Routes messages and manages the `routed` and `dead_letters` tables under one directory.

    The outbox and rejects are two partitions of `routed`, so one pass and one commit write both.
    Writes are idempotent without a checkpoint: a message is never added to a partition twice.
    """

    def __init__(
        self, spark: SparkSession, root: str, routes: DataFrame, rules: RoutingRules
    ) -> None:
        self.routed = Table(
            spark, f"{root}/routed", _ROUTED_SCHEMA, "destination", rebalance=False
        )
        self.dead_letters = Table(spark, f"{root}/dead_letters", _DEAD_LETTER_SCHEMA)
        self._routes = routes
        self._rules = rules

    def events(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Return the events to publish, optionally only those written under `labels`."""
        outgoing = self.routed.read(labels).filter("destination = 'outbox'")
        return outgoing.select("message_id", *OUTCOME_COLUMNS[1:], "enqueued_time")

    def rejects(self) -> DataFrame:
        """Return unroutable messages with their reject reason and original body."""
        rejected = self.routed.read().filter("destination = 'rejects'")
        return rejected.select("message_id", "reject_reason", "body")

    def route(self, messages: DataFrame) -> DataFrame:
        """Return each message's routing outcome without writing. Only rejects keep their `body`."""
        return route_messages(messages, self._routes, self._rules).selectExpr(
            "* EXCEPT (body)",
            "IF(reject_reason IS NULL, NULL, body) AS body",
            "IF(reject_reason IS NULL, 'outbox', 'rejects') AS destination",
        )

    def drain(
        self,
        messages: DataFrame,
        logs: DataFrame,
        telemetry: TelemetryLog,
        run_limit: int,
        as_of: datetime,
    ) -> None:
        """Route the active messages and record load metrics at `as_of`."""
        self._store_unseen(active_messages(messages))
        telemetry.append(
            sample_load_metrics(messages, logs, run_limit, as_of),
            str(as_of.timestamp()),
        )

    def replay_dead_letters(self, messages: DataFrame) -> DataFrame:
        """Replay dead-lettered messages with the current routes and return their outcomes."""
        dead_lettered = dead_letters(messages).distinct()
        self._store_unseen(dead_lettered, "destination = 'outbox'")
        routed = self.route(dead_lettered)
        self.dead_letters.replace(routed.filter("destination = 'rejects'"))
        return routed.select("message_id", "dead_letter_reason", *OUTCOME_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Return the routing outcomes of both outbox and rejected messages."""
        return self.routed.read().select("message_id", *OUTCOME_COLUMNS)

    def _store_unseen(self, messages: DataFrame, predicate: str = "true") -> None:
        df = self.route(messages).filter(predicate)
        if self.routed.exists():
            # Redeliveries keep their enqueue time, so the scan can skip files outside this range.
            enqueue_times = messages.selectExpr("unix_micros(enqueued_time) AS at")
            bounds = enqueue_times.selectExpr("min(at)", "max(at)").first()
            min_time, max_time = (
                F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
            )
            existing = self.routed.read().filter(
                F.col("enqueued_time").between(min_time, max_time)
            )
            existing_keys = existing.selectExpr(
                "message_id", "destination AS stored_in"
            ).distinct()
            condition = "destination = stored_in"
            df = lookup_join(
                df,
                existing_keys,
                ["message_id"],
                "left_anti",
                condition,
                key_sample(messages),
            )
        self.routed.append(df)
