"""Streaming jobs over the ticket journal: ticket states, failure alerts and claim leases.

A late event can change the meaning of every subsequent one, so a running aggregate is not enough, and a
ticket's history is too large to store safely in one state value. These jobs archive the events they need
in a table and rerun the batch logic for only the tickets that a micro-batch affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import literal, to_named_columns
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.journal import (
    JOURNAL_ORDER,
    get_distinct_events,
    event_struct,
    filter_events,
    last_event,
)
from tallygate.operators.tickets import history
from tallygate.operators.tickets.correspondence import PROGRESS_KINDS, with_progress
from tallygate.operators.tickets.notes import next_step
from tallygate.session import (
    run_concurrently,
    materialize,
    run_with_metrics,
    using_settings,
)
from tallygate.sinks.tables import OutputFolder, id_bucket
from tallygate.sources.tables import read_table
from tallygate.streaming.job import BucketedArchive, StreamJob
from tallygate.streaming.timers import TIMER_SETTINGS, emit_expired_keys

_LEASE_EXPIRED_CONDITION = "outcome IN ('expired', 'consumed_late')"
_AQE_SETTING = "spark.sql.adaptive.enabled"
# Claims are a small share of a ticket's events, so a lease bucket spans more ids than an event bucket would.
_LEASE_BUCKET = id_bucket("event_id DIV 10")


class TicketJournalJob(StreamJob):
    """Base class for jobs that need the full event history of the tickets in a batch."""

    source = "ticket_events"

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.journal = BucketedArchive(out, "journal", id_bucket("ticket_id"))

    def remember(self, events: DataFrame, batch_id: int, *columns: str) -> DataFrame:
        """Archive `events` and return all events so far for their tickets, each with its `batch_id`.

        Only the buckets of those tickets are read. A row with a null event id is not archived; it only selects a ticket.
        """
        batch_events = materialize(
            events.select("ticket_id", *JOURNAL_ORDER, "kind", *columns)
        )
        new_events = batch_events.filter("event_id IS NOT NULL")
        archived, _ = run_concurrently(
            self.out.spark,
            partial(self.journal.near, batch_events, batch_id),
            partial(self.journal.add, new_events, batch_id),
        )
        prior_events = skew_join(
            archived,
            batch_events.select("ticket_id").distinct(),
            "ticket_id",
            "left_semi",
        )
        return prior_events.unionByName(
            new_events.selectExpr("*", f"{batch_id}L AS batch_id")
        )


class TicketTracker(TicketJournalJob):
    """Maintains each ticket's current state and rule violations, and logs out-of-order events."""

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.states = out.table("ticket_state", "ticket_id")
        self.late_arrivals = out.log("late_arrivals")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = self.remember(
            history.get_state_changes(batch), batch_id, "state", "expected_version"
        )
        prior_events = events.filter(f"batch_id < {batch_id}")
        high_water_marks = prior_events.groupBy("ticket_id").agg(
            *to_named_columns(reached=last_event())
        )
        first_deliveries = events.groupBy("ticket_id", *JOURNAL_ORDER, "state").agg(
            *to_named_columns(batch_id="min(batch_id)")
        )
        late_events = skew_join(
            first_deliveries.filter(f"batch_id = {batch_id}"),
            high_water_marks,
            "ticket_id",
        )
        late_events = late_events.filter(f"{event_struct()} < reached").selectExpr(
            "* EXCEPT (reached)", "reached.event_id AS arrived_after"
        )
        run_concurrently(
            self.out.spark,
            lambda: self.states.upsert(history.audit_states(events), batch=batch_id),
            partial(self.late_arrivals.append, late_events, batch_id),
        )

    def result(self) -> DataFrame:
        return self.states.read()


class FailureAlerter(TicketJournalJob):
    """Maintains the alert table for a downstream notifier, with the context needed to act on each alert.

    Ticket numbers from `tickets` are stored at initialization, so a batch reads only the buckets for its tickets.
    If `tickets` is omitted, ticket numbers are null.
    """

    def __init__(
        self,
        out: OutputFolder,
        extra_codes: Sequence[str] = history.EXTRA_ALERTS,
        tickets: DataFrame | None = None,
    ):
        super().__init__(out)
        self.extra_codes = extra_codes
        tickets = tickets or out.spark.createDataFrame(
            [], "ticket_id bigint, ticket_number string"
        )
        self.numbers = out.table("ticket_numbers", "ticket_id")
        self.numbers.replace(tickets.select("ticket_id", "ticket_number"))
        self.alerts = out.table("alerts", "event_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        relevant_events = filter_events(batch, *PROGRESS_KINDS, "notify")
        events = materialize(
            self.remember(
                relevant_events, batch_id, "state", "reason_code", "ref_id", "delivered"
            )
        )
        alerts, progress = run_concurrently(
            self.out.spark,
            partial(history.failure_alerts, events, self.extra_codes),
            partial(with_progress, get_distinct_events(events, *PROGRESS_KINDS)),
        )
        alerts = alerts.join(
            progress.select("event_id", "stage", "write_attempted"), "event_id"
        )
        enriched = skew_join(alerts, self.numbers.near(events), "ticket_id", "left")
        self.alerts.upsert(
            enriched.selectExpr("*", f"{next_step('reason_code')} AS next_action"),
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "event_id", "ticket_id", "ts", "reason_code", "alert_status"
        )


class LeaseWatcher(TicketJournalJob):
    """Maintains the current outcome of every claim's lease, and logs each expiration as it happens.

    An event-time timer triggers reprocessing of a ticket when one of its leases expires. A consume event that arrives
    after the expiration was logged also adds a row to `lapses`, whose `previous_outcome` marks it as a correction.
    """

    settings = TIMER_SETTINGS

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.leases = out.table("leases", "event_id", bucket=_LEASE_BUCKET)
        self.lapses = out.log("lapses")
        self.clock = out.table("clock")

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.select(
            "ticket_id", *JOURNAL_ORDER, "kind", "claim_id", "expires_at"
        )
        expired_keys = emit_expired_keys(
            events, "ts", "ticket_id", "CASE WHEN kind = 'claim' THEN expires_at END"
        )
        return events.unionByName(expired_keys, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE in a stateful stream's session. The per-batch work is stateless, and needs AQE to
        # coalesce small partitions and write each bucket's rows to a single file.
        with using_settings(
            batch.sparkSession, {_AQE_SETTING: self.out.spark.conf.get(_AQE_SETTING)}
        ):
            self._update_leases(batch, batch_id)

    def _update_leases(self, batch: DataFrame, batch_id: int) -> None:
        def update_lease_history(df: DataFrame) -> DataFrame:
            lease_events = df.filter("kind IS NULL OR kind IN ('claim', 'consume')")
            return self.remember(lease_events, batch_id, "claim_id", "expires_at")

        events, metrics = run_with_metrics(
            batch, update_lease_history, micros="max(unix_micros(ts))"
        )
        max_event_time = self.out.spark.range(1).selectExpr(
            f"bigint({literal(metrics['micros'])}) AS micros"
        )
        self.clock.accumulate(
            max_event_time,
            lambda df: df.selectExpr("max(micros) AS micros"),
            batch=batch_id,
        )
        now = f"timestamp_micros({literal(self.clock.read().first().micros)})"

        claims = history.get_claim_leases(events)
        leases = materialize(
            claims.selectExpr("*", f"{history.lease_outcome(now)} AS outcome")
        )
        prior_leases = (
            self.leases.near(leases) if self.leases.exists() else leases.limit(0)
        )
        joined = leases.join(
            prior_leases.selectExpr("event_id", "outcome AS previous_outcome"),
            "event_id",
            "left",
        )
        expiry_changes = joined.filter(
            f"NOT (outcome <=> previous_outcome) AND ({_LEASE_EXPIRED_CONDITION} OR previous_{_LEASE_EXPIRED_CONDITION})"
        )
        # Write the log first, because a replayed batch detects no changes once the leases are upserted.
        self.lapses.append(
            expiry_changes.selectExpr("*", f"{now} AS noticed_at"), batch_id
        )
        self.leases.upsert(leases, batch=batch_id)

    def result(self) -> DataFrame:
        return self.leases.read().drop("expires_at")


def track_tickets_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the state, version and rule violations of each ticket as journal events arrive."""
    return TicketTracker(OutputFolder(spark, out_dir)).replay(data_dir)


def failure_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extra_codes: Sequence[str] = history.EXTRA_ALERTS,
) -> DataFrame:
    """Generate failure alerts, suppressing unchanged ones and marking unconfirmed deliveries for fallback."""
    return FailureAlerter(
        OutputFolder(spark, out_dir),
        extra_codes,
        read_table(spark, data_dir, "tickets"),
    ).replay(data_dir)


def claim_leases_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track execution claims as they are issued and consumed, and report expired leases."""
    return LeaseWatcher(OutputFolder(spark, out_dir)).replay(data_dir)
