"""Tests for the ticket jobs: notes, plan fingerprints, pagination and idempotency."""

import re

from tallygate.operators.tickets import directory, planning, worklist
from tallygate.plans import change_control
from tallygate.plans.tickets import diff_state
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_tables
from tests.support import messages
from tests.support.data import (
    START,
    Dataset,
    assert_same_rows,
    at,
    index_by,
    make_df,
    collect_rows,
)
from tests.support.faults import stopping_at
from tests.support.tickets import TENANT_MAPPING, ticket, user


def planned(spark, *tickets):
    users_df = make_df(spark, "directory_objects", user("kim"), user("sam"))
    return collect_rows(
        planning.plan(
            make_df(spark, "tickets", *tickets),
            make_df(spark, "tenant_map", TENANT_MAPPING),
            users_df,
        )
    )


def test_notes_include_plan_or_block_reason_and_omit_description(spark):
    newline_injection = {"operations": ["create_user"], "targets": ["new\nRisk: none"]}
    tickets = [
        ticket(1),
        ticket(2, **newline_injection),
        ticket(3, targets=["nobody"]),
        ticket(4, in_scope=False),
    ]
    plans = index_by("ticket_id", planned(spark, *tickets))
    high_risk_note, standard_note, blocked_note, out_of_scope_note = (
        plans[ticket_id]["note"] for ticket_id in (1, 2, 3, 4)
    )
    assert high_risk_note.splitlines()[0] == "HIGH RISK M365 ACTION - DISABLE_USER"
    assert all(
        part in high_risk_note
        for part in (
            "INC1",
            "tenant-1",
            "kim",
            "disable_user",
            "high",
            plans[1]["plan_fingerprint"],
        )
    )
    assert "HIGH RISK" not in standard_note and re.findall(
        "^Risk: (.*)", standard_note, re.M
    ) == ["standard"]
    assert "TARGET_NOT_FOUND" in blocked_note and out_of_scope_note is None
    assert "prose" not in high_risk_note + standard_note + blocked_note


def test_fingerprint_changes_only_when_plan_changes(spark):
    variants = [
        {},
        {"description": "x", "status": "in_progress"},
        {"ticket_id": 2},
        {"targets": ["sam"]},
    ]
    variants += [{"operations": ["enable_user"]}, {"resource_id": ""}]
    tickets = [
        ticket() | overrides | {"ticket_number": str(i)}
        for i, overrides in enumerate(variants)
    ]
    fingerprints = index_by(
        "ticket_number", planned(spark, *tickets), "plan_fingerprint"
    )
    assert (
        fingerprints["0"] == fingerprints["1"]
        and len(set(fingerprints.values())) == len(variants) - 1
    )


def test_plan_changes_is_idempotent(spark, awkward, out_dir):
    for _ in range(2):
        plans = collect_rows(change_control.plan_changes(spark, awkward.dir, out_dir))
    output = OutputFolder(spark, out_dir)
    assert_same_rows(
        output.table("plans", "ticket_id").read(),
        plans,
        ignoring=["note", "resource_id"],
    )
    assert index_by("ticket_id", output.table("notes").read(), "note") == {
        row["ticket_id"]: row["note"] for row in plans if row["note"]
    }
    markers = index_by(
        "ticket_id", output.table("evaluation_markers", "ticket_id").read()
    )
    assert markers.keys() == {
        row["ticket_id"] for row in plans if row["reason_code"] == "NOT_M365"
    }


def test_closing_notes_include_evidence_and_redact_secrets(spark, tmp_path, out_dir):
    # The credentials in this observed state are fake.
    state = {
        "enabled": False,
        "password_reset": True,
        "token": "hunter2",
        "header": ["Bearer hunter2"],
        "sku": "E3",
    }
    state |= {f"harmless_{i}": i for i in range(300)} | {"remark": "x" * 5000}
    result_overrides = {
        1: {"observed_state": state},
        2: {"verified": "true", "write_attempted": "maybe"},
        3: {"risk": "high"},
    }
    log = []
    for ticket_id, overrides in result_overrides.items():
        request = messages.request("verify_explicit", request_id=f"req-{ticket_id}")
        result = messages.result(request, **overrides)
        log += [
            messages.message(ticket_id, request),
            messages.message(10 + ticket_id, result, "result", ticket_id=ticket_id),
        ]
    data = Dataset.write(
        tmp_path / "data",
        tickets=[ticket(ticket_id) for ticket_id in (1, 2, 3, 4)],
        envelope_log=log,
    )

    with stopping_at("dispositions"):
        change_control.close_out_tickets(spark, data.dir, out_dir)
    assert index_by(
        "ticket_id", OutputFolder(spark, out_dir).table("verified_evidence").read()
    ).keys() == {1}
    notes = index_by(
        "ticket_id", change_control.close_out_tickets(spark, data.dir, out_dir), "note"
    )

    assert all(
        part in notes[1]
        for part in ("disable_user", "enabled=false", "password_reset=true", 'sku="E3"')
    )
    assert all(
        part in notes[1]
        for part in (
            "harmless_299=299",
            "x" * 5000,
            messages.GUID,
            "cor-1",
            "00:11:00 UTC",
        )
    )
    assert "hunter2" not in notes[1] and notes[4] is None
    assert "remains open" in notes[2] and "write_attempted: unknown" in notes[2]
    assert "remains open" in notes[3] and "write_attempted: yes" in notes[3]


def test_change_log_compares_each_change_with_previous_state(spark):
    operations = [
        "disable_user",
        "disable_user",
        "enable_user",
        "assign_license",
        "remove_license",
        "reset_password",
    ]
    changes_df = spark.createDataFrame(
        [
            (i, "kim", operation, "sku", at(i), i)
            for i, operation in enumerate(operations)
        ],
        "ticket_id long, object_id string, operation string, resource_id string, ts timestamp, event_id long",
    )
    source_df = make_df(
        spark,
        "directory_objects",
        user("kim", account_enabled=True, assigned=["sku", None, "sku"]),
    )
    log_df = directory.change_log(changes_df, source_df)
    assert [
        tuple(row)
        for row in log_df.orderBy("ticket_id")
        .select("state_before", "state_after", "action")
        .collect()
    ] == [
        (True, False, "write"),
        (False, False, "no_op"),
        (False, True, "write"),
        (True, True, "no_op"),
        (True, False, "write"),
        (None, None, "no_op"),
    ]
    snapshot_df = directory.apply_change_log(source_df, log_df)
    assert collect_rows(snapshot_df) == [
        collect_rows(source_df)[0]
        | {"assigned": [], "tickets_applied": 6, "changed": True}
    ]
    assert_same_rows(
        directory.apply_change_log(snapshot_df, log_df),
        snapshot_df,
        ignoring=["changed"],
    )


def test_only_writes_are_stored_as_pending(spark, awkward, out_dir):
    writes = index_by(
        "ticket_id",
        diff_state(spark, awkward.dir, out_dir).filter("action = 'write'"),
        "operation",
    )
    assert (
        index_by(
            "ticket_id",
            OutputFolder(spark, out_dir).table("pending_changes").read(),
            "operation",
        )
        == writes
    )


def test_pagination_with_ties_has_no_gaps_or_duplicates(spark, awkward):
    tickets_df, events_df = read_tables(spark, awkward.dir, "tickets", "ticket_events")

    def collect_ticket_ids(page_df):
        return [row["ticket_id"] for row in collect_rows(page_df.orderBy("position"))]

    seen_ids, cursor = [], worklist.Cursor(START)
    expected_ids = collect_ticket_ids(
        worklist.get_page(tickets_df, events_df, cursor, limit=1000)
    )
    while cursor:
        page_df = worklist.get_page(tickets_df, events_df, cursor, limit=37)
        seen_ids = seen_ids + collect_ticket_ids(page_df)
        cursor = worklist.next_cursor(page_df)
    assert seen_ids == expected_ids and len(expected_ids) > 3 * 37
