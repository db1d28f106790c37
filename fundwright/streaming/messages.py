"""Streaming jobs for queue message routing, throttling and duplicate detection."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundwright.operators.grouping import aggregate
from fundwright.plans.events.admission import with_release_time
from fundwright.plans.events.outbox import Outbox
from fundwright.plans.events.queues import active_messages
from fundwright.plans.events.routing import RoutingRules
from fundwright.plans.events.telemetry import TelemetryLog, sample_load_metrics
from fundwright.sources.tables import Table
from fundwright.streaming.copies import deduplicate_stream
from fundwright.streaming.job import ForeachBatchJob, UpsertJob


class EventRoutingJob(ForeachBatchJob):
    """Deduplicates active messages and routes each exactly once, to the outbox or to rejects."""

    def __init__(
        self, spark: SparkSession, root: str, routes: DataFrame, rules: RoutingRules
    ) -> None:
        super().__init__(spark, root)
        self.outbox = Outbox(spark, root, routes, rules)

    def transform(self, stream: DataFrame) -> DataFrame:
        messages_df = active_messages(stream).select(
            "message_id", "enqueued_time", "body"
        )
        return self.outbox.route(deduplicate_stream(messages_df, "message_id"))

    def write(self, batch: DataFrame, label: str) -> None:
        if self.outbox.routed.has_label(label):
            batch.write.format("noop").mode("append").save()
        else:
            self.outbox.routed.append(batch, label)

    def result(self) -> DataFrame:
        return self.outbox.outcomes()


class ThrottledDispatchJob(EventRoutingJob):
    """Extends `EventRoutingJob` to release events only while at most `run_limit` runs are active.

    Payloads are stored once, in the outbox. Releasing an event appends its ID and release time to
    `released`; events with no such record are pending. Each micro-batch checks the pending events
    against the current logs from `read_logs`.

    Args:
        wake_on: A stream, usually of the logs, whose new rows trigger micro-batches. This lets
            pending events be released when load drops, even if no new messages arrive.
        telemetry: Receives a load metrics sample for each micro-batch that has pending events.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        routes: DataFrame,
        rules: RoutingRules,
        read_logs: Callable[[], DataFrame],
        run_limit: int,
        wake_on: DataFrame | None = None,
        telemetry: TelemetryLog | None = None,
    ) -> None:
        super().__init__(spark, root, routes, rules)
        self.released = Table(
            spark, f"{root}/released", "message_id bigint, released_at timestamp"
        )
        # This table's commit labels identify the micro-batches that left no events pending.
        self._cleared = Table(spark, f"{root}/cleared", "message_id bigint")
        self._read_logs = read_logs
        self._run_limit = run_limit
        self._wake_on = wake_on
        self._telemetry = telemetry

    def transform(self, stream: DataFrame) -> DataFrame:
        if self._wake_on is not None:
            trigger_stream = self._wake_on.filter("false").select()
            stream = stream.unionByName(trigger_stream, allowMissingColumns=True)
        return super().transform(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        super().write(batch, label)
        self._release(label)

    def release_held(self, now: datetime) -> None:
        """Recheck pending events at `now`, as runs may have gone stale. Stop the query first."""
        self._release(f"retry-{len(self.released.labels())}", now)

    def result(self) -> DataFrame:
        """Return all routed events. `released_at` is null for pending events."""
        events_df = self.outbox.events().join(
            self.released.read(), "message_id", "left"
        )
        return events_df.selectExpr(
            "*", "NOT released_at <=> enqueued_time AS was_deferred"
        )

    def _held(self) -> DataFrame:
        """Return pending IDs and enqueue times, reading only data since the last empty backlog."""
        release_labels = self.released.labels()
        cleared_labels = self._cleared.labels()
        completed_labels = set(
            release_labels[: release_labels.index(cleared_labels[-1]) + 1]
            if cleared_labels
            else ()
        )
        events_df = self.outbox.events(
            set(self.outbox.routed.labels()) - completed_labels
        )
        released_df = self.released.read(set(release_labels) - completed_labels)
        return events_df.select("message_id", "enqueued_time").join(
            released_df, "message_id", "anti"
        )

    def _release(self, label: str, now: datetime | None = None) -> None:
        pending_df = self._held()
        logs_df = self._read_logs()
        max_enqueued_time = (
            pending_df.selectExpr("max(enqueued_time)").toArrow()[0][0].as_py()
        )
        if max_enqueued_time is None or self.released.has_label(label):
            return
        if self._telemetry is not None:
            active_df = pending_df.selectExpr("*", "'active' AS message_state")
            sample = sample_load_metrics(
                active_df, logs_df, self._run_limit, now or max_enqueued_time
            )
            self._telemetry.append(sample, label)
        # The backlog was already checked up to its latest enqueue time, so skip older logs.
        new_events_df = self.outbox.events([label]).select(*pending_df.columns)
        backlog_df = pending_df.join(new_events_df, "message_id", "anti")
        last_checked_time = backlog_df.selectExpr("max(enqueued_time)").scalar()
        candidates_df = new_events_df.union(
            backlog_df.withColumn("enqueued_time", last_checked_time)
        )
        decisions_df = with_release_time(candidates_df, logs_df, self._run_limit, now)
        self.released.append(decisions_df.filter("released_at IS NOT NULL"), label)
        if self._held().isEmpty():
            self._cleared.append(pending_df.limit(0), label)


class DuplicateMessagesJob(UpsertJob):
    """Tracks message bodies received on the same queue under multiple message IDs."""

    table = "resent"
    schema = """first_message_id bigint, queue_name string, first_enqueued timestamp,
                last_enqueued timestamp, messages bigint, digest string"""
    keys = ("queue_name", "digest")

    def transform(self, stream: DataFrame) -> DataFrame:
        # The state store holds a SHA-256 digest of the full body instead of the body itself.
        messages_df = stream.filter("length(body) > 0").selectExpr(
            "message_id", "queue_name", "enqueued_time", "sha2(body, 256) AS digest"
        )
        return aggregate(
            deduplicate_stream(messages_df, "message_id"),
            ["queue_name", "digest"],
            first_message_id="min_by(message_id, struct(enqueued_time, message_id))",
            first_enqueued="min(enqueued_time)",
            last_enqueued="max(enqueued_time)",
            messages="count(*)",
        ).filter("messages > 1")

    def result(self) -> DataFrame:
        return super().result().drop("digest")
