"""Example and property tests for invoice jobs whose exact output is not specified by a reference SQL query."""

import re
from collections import defaultdict
from datetime import date

from tallygate.operators.invoices import normalize
from tallygate.plans import analysis, lines, matches
from tallygate.sinks.tables import OutputFolder
from tests.support.data import Dataset, assert_same_rows, index_by, collect_rows
from tests.support.invoices import charge, rule, run, run_event


def assert_is_quantile(estimate, values, quantile):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)


def test_usage_rows_are_aggregated_only_when_provider_rule_applies(
    spark, tmp_path, out_dir
):
    usage = [
        charge(n, provider="alder" if n < 181 else "teak", record_family="rec010")
        for n in range(362)
    ]
    data = Dataset.write(tmp_path / "data", invoice_rows=usage)
    aggregated = index_by(
        "row_id", lines.aggregate_usage_lines(spark, data.dir, out_dir)
    )
    assert len(aggregated) == 1 + 181 and (
        aggregated[0]["source_rows"],
        aggregated[0]["amount"],
    ) == (181, 1810)
    lineage = index_by(
        "row_id",
        OutputFolder(spark, out_dir).table("usage_lineage").read(),
        "output_row_id",
    )
    assert lineage == {n: 0 if n < 181 else n for n in range(362)}


def test_invalid_amount_quarantines_entire_run_but_not_other_runs(
    spark, tmp_path, out_dir
):
    rows = [
        charge(1),
        charge(1),
        charge(2, amount_text="abc", suppress_reason="x"),
        charge(3, run_id=2),
    ]
    data = Dataset.write(tmp_path / "data", invoice_rows=rows)
    assert index_by(
        "row_id", lines.quality_findings(spark, data.dir, out_dir), "code"
    ) == {2: "INVALID_AMOUNT"}
    assert index_by(
        "row_id", OutputFolder(spark, out_dir).table("quarantined_rows").read()
    ).keys() == {1, 2}
    assert index_by("row_id", lines.normalize_lines(spark, data.dir)).keys() == {3}


def test_candidate_requests_are_stored_with_their_lines(spark, awkward, out_dir):
    line_counts = index_by(
        "idempotency_key",
        matches.candidate_requests(spark, awkward.dir, out_dir),
        "line_count",
    )
    stored_counts = (
        OutputFolder(spark, out_dir)
        .table("request_lines")
        .read()
        .groupBy("idempotency_key")
        .count()
    )
    assert index_by("idempotency_key", stored_counts, "count") == line_counts


def test_exception_evidence_reports_truncation_and_redacts_secrets(
    spark, tmp_path, out_dir
):
    # The bearer token is fake.
    events = [
        run_event(n, "evidence", row_id=1, case_id="k", query_no=1, note="Bearer abc")
        for n in range(7)
    ]
    events.append(
        run_event(9, "evidence", row_id=1, case_id="small", query_no=1, note="seen")
    )
    matches.exception_evidence(
        spark,
        Dataset.write(
            tmp_path / "data", invoice_rows=[charge(1)], run_events=events
        ).dir,
        out_dir,
    )
    out = OutputFolder(spark, out_dir)
    assert index_by(
        "event_id", out.table("accepted_evidence").read(), "note"
    ) == dict.fromkeys(range(5)) | {9: "seen"}
    assert out.table("accepted_evidence").read().filter("redacted").count() == 5
    assert_same_rows(
        out.table("case_receipts").read(),
        [
            {
                "run_id": 1,
                "case_id": "k",
                "offered": 7,
                "accepted": 5,
                "queries_used": 1,
                "truncated": True,
            },
            {
                "run_id": 1,
                "case_id": "small",
                "offered": 1,
                "accepted": 1,
                "queries_used": 1,
                "truncated": False,
            },
        ],
    )


def test_every_unresolved_line_is_diagnosed_once(spark, data):
    unresolved = [
        row
        for row in data.defined("classify_matches")
        if row["status"] != "auto_matched"
    ]
    assert index_by(
        "row_id", analysis.diagnose_exceptions(spark, data.dir), "status"
    ) == index_by("row_id", unresolved, "status")


def test_approx_charge_profile_is_within_error_bounds(spark, data):
    groups = defaultdict(list)
    for line in data.defined("normalize_lines"):
        if line["invoice_date"]:
            groups[line["provider"], line["invoice_date"].replace(day=1)].append(line)
    for row in collect_rows(analysis.approx_charge_profile(spark, data.dir)):
        group = groups.pop((row["provider"], row["month_start"]))
        amounts = [line["amount"] for line in group]
        services = {line["service_id_normalized"] for line in group} - {None}
        assert (row["line_count"], row["total_amount"]) == (len(amounts), sum(amounts))
        assert abs(row["services"] - len(services)) <= max(2, 0.05 * len(services))
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}"], amounts, percentile / 100)
    assert not groups


def test_approx_stage_durations_are_within_error_bounds(spark, data):
    runs = index_by("run_id", data.rows("recon_runs"))
    stage_start_ts = {run_id: row["started_at"] for run_id, row in runs.items()}
    groups = defaultdict(list)
    for event in sorted(data.defined("run_journal"), key=lambda event: event["place"]):
        run_id, is_terminal = event["run_id"], event["status"] in (
            "completed",
            "skipped",
            "failed",
        )
        if (
            event["kind"] == "stage"
            and event["stage_no"] is not None
            and is_terminal
            and run_id in runs
        ):
            if event["status"] == "completed":
                groups[runs[run_id]["provider"], event["stage_no"]].append(
                    (event["ts"] - stage_start_ts[run_id]).total_seconds()
                )
            stage_start_ts[run_id] = event["ts"]
    for row in collect_rows(analysis.approx_stage_durations(spark, data.dir)):
        durations = groups.pop((row["provider"], row["stage_no"]))
        assert row["completions"] == len(durations)
        assert_is_quantile(row["p50_seconds"], durations, 0.5)
        assert_is_quantile(row["p95_seconds"], durations, 0.95)
    assert not groups
