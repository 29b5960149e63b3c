"""Test that streaming results match batch results regardless of micro-batching, arrival order and restarts."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygate.cli import discover_jobs
from tallygate.sinks.tables import IDS_PER_BUCKET, OutputFolder
from tallygate.sources.tables import SCHEMAS, read_table_stream
from tallygate.streaming.invoices import DEFAULT_AS_OF, PackageReconciler, RunTracker
from tallygate.streaming.tickets import FailureAlerter, LeaseWatcher, TicketTracker
from tests.support.data import (
    arrow_table,
    at,
    index_by,
    make_df,
    collect_rows,
    sorted_tuples,
)
from tests.support.faults import stopping_at
from tests.support.invoices import record, rule, run, run_event
from tests.support.packages import LEGACY_DETAIL_HEADER, csv_text, package


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Return a function that writes one file of ticket events to the stream source and runs a new job instance."""
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def deliver_events(job_cls, *events):
        rows = [
            {"ticket_id": 1, "ts": at(event["event_id"]), "kind": "state"} | event
            for event in events
        ]
        pq.write_table(
            arrow_table(SCHEMAS["ticket_events"], rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return collect_rows(
            job_cls(OutputFolder(spark, out_dir)).drain(
                read_table_stream(spark, str(source_dir), "ticket_events")
            )
        )

    return deliver_events


def test_restarted_validator_routes_every_request_exactly_once(spark, awkward, out_dir):
    with stopping_at("quarantined_requests", 1):
        discover_jobs()["validate_envelopes_stream"](spark, awkward.dir, out_dir)
    counts = collect_rows(
        discover_jobs()["validate_envelopes_stream"](spark, awkward.dir, out_dir)
    )

    expected_codes = index_by(
        "message_id",
        discover_jobs()["validate_envelopes"](spark, awkward.dir),
        "safe_reason_code",
    )
    out = OutputFolder(spark, out_dir)
    accepted = (
        out.log("accepted_requests").read().selectExpr("message_id", "'VALID' AS code")
    )
    quarantined = (
        out.log("quarantined_requests").read().select("message_id", "safe_reason_code")
    )
    assert index_by("message_id", accepted.union(quarantined), "code") == expected_codes
    assert sum(row["requests"] for row in counts) == len(expected_codes)


def test_late_event_clears_violations_caused_by_sequence_gap(spark, deliver, out_dir):
    states = ("discovered", "ready_to_claim", "claimed")
    first, second, third = (
        {"event_id": n, "state": state, "expected_version": n}
        for n, state in enumerate(states)
    )
    (initial,) = deliver(TicketTracker, first, third)
    (final,) = deliver(TicketTracker, second, first)
    columns = ("current_state", "version", "bad_transitions", "stale_versions")
    assert [[row[name] for name in columns] for row in (initial, final)] == [
        ["claimed", 2, 1, 1],
        ["claimed", 3, 0, 0],
    ]
    assert index_by(
        "event_id",
        OutputFolder(spark, out_dir).log("late_arrivals").read(),
        "arrived_after",
    ) == {1: 2}


def test_batch_reads_only_buckets_for_its_tickets(deliver, out_dir):
    deliver(TicketTracker, {"event_id": 1, "state": "discovered"})
    # The first ticket's stored events are corrupted on purpose, so that reading them would fail.
    (first_ticket_file,) = Path(out_dir).glob("journal/bucket=0/*.parquet")
    first_ticket_file.write_bytes(b"unreadable")
    states = deliver(
        TicketTracker,
        {"event_id": 2, "ticket_id": IDS_PER_BUCKET, "state": "discovered"},
    )
    assert len(states) == 2


def test_stored_alerts_record_stage_reached_before_failure(spark, deliver, out_dir):
    started = {"state": "write_started"}
    failed = {"state": "failed", "reason_code": "EXECUTION_FAILED"}
    deliver(
        FailureAlerter,
        started | {"event_id": 1},
        {"event_id": 2, "kind": "dispatch"},
        failed | {"event_id": 3},
    )
    (alert,) = collect_rows(OutputFolder(spark, out_dir).table("alerts").read())
    assert (alert["stage"], alert["write_attempted"]) == ("write_started", "unknown")
    assert "Do not repeat" in alert["next_action"]


def test_late_failure_clears_alert_suppression(deliver):
    failed = {"reason_code": "EXECUTION_FAILED"}
    unknown = {"reason_code": "EXECUTION_OUTCOME_UNKNOWN"}
    initial = deliver(
        FailureAlerter, failed | {"event_id": 1}, failed | {"event_id": 3}
    )
    final = deliver(
        FailureAlerter,
        unknown | {"event_id": 2},
        {"event_id": 4, "kind": "notify", "ref_id": 3, "delivered": True},
    )
    assert index_by("event_id", initial, "alert_status") == {
        1: "fallback",
        3: "suppressed",
    }
    assert index_by("event_id", final, "alert_status") == {
        1: "fallback",
        2: "fallback",
        3: "delivered",
    }


def test_lease_expires_on_global_event_time_until_late_consume_arrives(
    spark, deliver, out_dir
):
    events = [
        {"event_id": 1, "kind": "claim", "claim_id": "c", "expires_at": at(5)},
        {"event_id": 5, "ticket_id": 2},
        {"event_id": 2, "kind": "consume", "claim_id": "c"},
    ]
    assert [deliver(LeaseWatcher, event)[0]["outcome"] for event in events] == [
        "live",
        "expired",
        "consumed",
    ]
    expiry_log = OutputFolder(spark, out_dir).log("lapses").read()
    assert sorted_tuples(expiry_log, "previous_outcome", "outcome", "noticed_at") == [
        ("expired", "consumed", at(5)),
        ("live", "expired", at(5)),
    ]


def test_lease_expiry_has_microsecond_precision(deliver):
    before_expiry, expiry, after_expiry = (
        at(5) + timedelta(microseconds=n) for n in (100, 200, 300)
    )
    claim = {"event_id": 1, "kind": "claim", "claim_id": "c", "expires_at": expiry}
    assert (
        deliver(
            LeaseWatcher, claim, {"event_id": 2, "ticket_id": 2, "ts": before_expiry}
        )[0]["outcome"]
        == "live"
    )
    assert (
        deliver(LeaseWatcher, {"event_id": 3, "ticket_id": 2, "ts": after_expiry})[0][
            "outcome"
        ]
        == "expired"
    )


def test_leases_for_adjacent_ticket_ids_share_one_file(deliver, out_dir):
    claims = [
        {"event_id": 500 * n, "ticket_id": n, "kind": "claim", "claim_id": f"c{n}"}
        for n in range(40)
    ]
    assert len(deliver(LeaseWatcher, *claims)) == 40
    assert len(list(Path(out_dir).glob("leases/*/bucket=*/*.parquet"))) == 1


def test_leases_keep_claims_with_nulls_and_drop_duplicates(deliver):
    claim = {"event_id": 1, "kind": "claim", "claim_id": "c", "expires_at": at(9)}
    claims_with_nulls = [
        claim | {"event_id": 2, "claim_id": None},
        claim | {"event_id": 3, "ticket_id": None, "expires_at": None},
    ]
    consume_events = [
        {"event_id": 5, "kind": "consume", "claim_id": "c"},
        {"event_id": 6, "kind": "consume"},
    ]
    leases = deliver(
        LeaseWatcher,
        claim,
        claim,
        *claims_with_nulls,
        *consume_events,
        {"event_id": 7, "kind": None},
        {"event_id": 10},
    )
    assert len(leases) == 3 and index_by("event_id", leases, "outcome") == {
        1: "consumed",
        2: "expired",
        3: "no_lease",
    }


def test_state_stays_bounded_and_duplicate_and_late_events_count_once(
    spark, tmp_path, out_dir
):
    def make_stage_event(event_id, day):
        return run_event(
            event_id, "stage", ts=at(24 * 60 * day), stage_no=1, status="running"
        )

    for day in range(0, 18, 3):
        # Every micro-batch repeats the first event and the previous batch's late event.
        late_events = [make_stage_event(-number, 0) for number in (0, day + 3, day)]
        events = [
            *(make_stage_event(100 * day + n, day) for n in range(20)),
            *late_events,
        ]
        pq.write_table(
            arrow_table(SCHEMAS["run_events"], events), tmp_path / f"{day:02}.parquet"
        )
        os.utime(tmp_path / f"{day:02}.parquet", (day, day))
    tracker = RunTracker(
        OutputFolder(spark, out_dir),
        make_df(spark, "recon_runs", run(1)),
        DEFAULT_AS_OF,
    )
    query = tracker.start(
        read_table_stream(spark, f"{tmp_path}/*.parquet", "run_events", 1),
        availableNow=True,
    )
    query.awaitTermination()
    state_row_counts = [
        progress["stateOperators"][0]["numRowsTotal"]
        for progress in query.recentProgress
    ]
    assert len(state_row_counts) == 6 and state_row_counts[2:] == [40] * 4
    assert index_by("run_id", tracker.result(), "event_count") == {1: 6 * 21}


def test_small_batch_reads_only_billing_buckets_for_its_accounts(spark, out_dir):
    billing = make_df(
        spark, "billing_records", *(record(n, account=f"A{n}") for n in range(200))
    )
    reconciler = PackageReconciler(
        OutputFolder(spark, out_dir), billing, make_df(spark, "match_rules", rule())
    )
    # The buckets of all other accounts are corrupted on purpose, so that reading one would fail.
    files = Path(out_dir).glob("billing/*/bucket=*/*.parquet")
    unrelated_files = [
        file
        for file in files
        if "A7" not in pq.ParquetFile(file).read()["account"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_bytes(b"unreadable")
    invoice = csv_text(
        LEGACY_DETAIL_HEADER,
        [["I", "A7", "service-1", "01/01/2024", "31/01/2024", "10", "Link"]],
    )
    reconciler.process(
        make_df(spark, "invoice_files", package(1, "teak", "a.csv", invoice)), 0
    )
    assert len(unrelated_files) >= 15 and sorted_tuples(
        reconciler.result(), "status", "row_count"
    ) == [("auto_matched", 1)]
