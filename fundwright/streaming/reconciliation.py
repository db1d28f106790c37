"""Streaming reconciliation of emitted events against trigger runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundwright.functions.dates import to_micros, micros_between
from fundwright.operators.intermediate import cached
from fundwright.plans.events.logs import (
    EVENT_KEY,
    filter_valid_events,
    parse_trace_events,
    parse_trigger_run_events,
)
from fundwright.plans.events.reconciliation import filter_events_with_trigger
from fundwright.sources.tables import Table
from fundwright.streaming.copies import deduplicate_stream
from fundwright.streaming.job import ForeachBatchJob
from fundwright.streaming.salts import StreamSalts

# A run matches an event if the two were logged at most a day apart, in either order.
_MAX_WAIT_MICROS = to_micros(timedelta(days=1))
_WITHIN_WINDOW_CONDITION = (
    f"abs({micros_between('logged_at', 'run_logged_at')}) <= {_MAX_WAIT_MICROS}"
)

_RESULT_SCHEMA = """event_log_id bigint, run_log_id bigint, event_time string, trigger_time string,
              event_type string, subject string, passed boolean, fails_at timestamp"""


class EventReconciliationJob(ForeachBatchJob):
    """Mark an event as passed when its run is logged, or as failed after one day of log time.

    Events and runs are buffered in join state, where each new row looks up only its own key. There
    are no timers, because a watermark would drop late runs that must override a failure. Instead, a
    provisional failure is written immediately for each event. It takes effect once the clock (the
    latest log timestamp seen) reaches `fails_at`, and applies as long as the event has no pass.
    Results are therefore append-only, and the clock is the only earlier output a micro-batch reads.
    """

    def __init__(self, spark: SparkSession, root: str, triggers: DataFrame) -> None:
        super().__init__(spark, root)
        self._verdicts = Table(spark, f"{root}/verdicts", _RESULT_SCHEMA)
        self._clock = Table(spark, f"{root}/clock", "reached timestamp")
        self._triggers = triggers

    def transform(self, stream: DataFrame) -> DataFrame:
        events = filter_events_with_trigger(
            filter_valid_events(parse_trace_events(stream)), self._triggers
        ).selectExpr(*EVENT_KEY, "log_id AS event_log_id", "logged_at", "event_type")
        runs = filter_valid_events(parse_trigger_run_events(stream)).selectExpr(
            *EVENT_KEY,
            "log_id AS run_log_id",
            "logged_at AS run_logged_at",
            "trigger_time",
        )
        salts = StreamSalts(self.checkpoint, EVENT_KEY)
        salts.settle(events, runs)
        events = deduplicate_stream(events, "event_log_id")
        matches = salts.join(events, deduplicate_stream(runs, "run_log_id")).filter(
            _WITHIN_WINDOW_CONDITION
        )

        fails_at = f"timestamp_micros(unix_micros(logged_at) + {_MAX_WAIT_MICROS + 1}) AS fails_at"
        failures = events.selectExpr("*", "false AS passed", fails_at)
        output_df = matches.selectExpr("*", "true AS passed")
        for df in (failures, stream.selectExpr("logged_at AS reached")):
            output_df = output_df.unionByName(df, allowMissingColumns=True)
        return output_df

    def write(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as batch_df:
            # Write passes first, so a crash between the two writes cannot cause false failures.
            self._verdicts.append(batch_df.filter("passed IS NOT NULL"), label)
            self._move_clock(batch_df.select("reached"))

    def finish(self) -> None:
        """Mark all pending events as failed. Call this when no more logs are expected."""
        self._move_clock(self._verdicts.read().select("fails_at"))

    def result(self) -> DataFrame:
        """Return all passes, plus failures for events that timed out with no matching run."""
        is_timed_out = (
            F.col("fails_at") <= self._clock.read().selectExpr("max(reached)").scalar()
        )
        results = self._verdicts.read()
        passes = results.filter("passed")
        matched_ids = passes.select("event_log_id").distinct()
        failures = results.filter(is_timed_out).join(
            matched_ids, "event_log_id", "left_anti"
        )
        return passes.unionByName(failures).drop("fails_at")

    def _move_clock(self, timestamps: DataFrame) -> None:
        self._clock.replace(
            self._clock.read().union(timestamps).selectExpr("max(reached) AS reached")
        )
