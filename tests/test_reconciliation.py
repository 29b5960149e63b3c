"""End-to-end reconciliation tests, from invoice packages to published reports, including failure recovery."""

import csv
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallygate.sources.tables import SCHEMAS, read_table
from tallygate.streaming.invoices import reconcile_stream
from tests.support import naive_parser
from tests.support.data import Dataset, arrow_table, assert_same_rows, index_by
from tests.support.faults import stopping_at
from tests.support.invoices import record, rule, run
from tests.support.packages import LEGACY_DETAIL_HEADER, csv_text, package

LINES_SCHEMA = (
    SCHEMAS["invoice_rows"] + ", service_id_normalized string, amount decimal(18,6)"
)


def naive_lines(files, run_key):
    lines = [
        line
        | {"run_id": file[run_key], "provider": file["provider"]}
        | {
            "supplier_invoice_account": line["account"],
            "service_id_normalized": line["service_id"],
        }
        for file in files
        for line in naive_parser.parse_lines(file)
    ]
    return arrow_table(
        LINES_SCHEMA, [line | {"row_id": row_id} for row_id, line in enumerate(lines)]
    ).drop_columns("service_id")


def naive_totals(data, lines, error_codes):
    amounts = defaultdict(list)
    for row in data.defined("raw_report", normalize_lines=lines):
        if row["run_id"] not in error_codes:
            amount = row[
                (
                    "billing_amount"
                    if row["status"] == "billing_only"
                    else "supplier_amount"
                )
            ]
            amounts[row["run_id"], row["status"]].append(amount or 0)
    totals = [
        (run_id, status, len(values), sum(values))
        for (run_id, status), values in amounts.items()
    ]
    totals += [(run_id, code, 0, None) for run_id, code in error_codes.items()]
    return [
        dict(zip(("run_id", "status", "row_count", "amount"), row)) for row in totals
    ]


def naive_reconciliation(data):
    recon_run_ids = {
        row["run_id"]
        for row in data.rows("recon_runs")
        if row["run_mode"] == "reconciliation"
    }
    files = [
        file for file in data.rows("invoice_files") if file["run_id"] in recon_run_ids
    ]
    lines = naive_lines(files, "run_id")
    period_decisions = index_by(
        "run_id", data.defined("resolve_periods", normalize_lines=lines), "decision"
    )
    passed_intake = index_by("file_id", data.defined("verify_intake"), "ok")
    error_codes = {}
    for file in files:
        run_id, status = file["run_id"], naive_parser.parse(file)[1]
        error_conditions = {
            "SOURCE_AMBIGUOUS": sum(other["run_id"] == run_id for other in files) > 1,
            "INTAKE_MISMATCH": not passed_intake[file["file_id"]],
            status: status != "parsed",
            "PERIOD_MISMATCH": period_decisions.get(run_id) == "blocked",
        }
        error_codes |= {
            run_id: code
            for code, applies in reversed(error_conditions.items())
            if applies
        }
    return naive_totals(data, lines, error_codes)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_streaming_reconciliation_matches_reference_after_restart(spark, data, out_dir):
    files = index_by("file_id", data.rows("invoice_files"))
    error_codes = {
        file_id: code
        for file_id, file in files.items()
        if (code := naive_parser.parse(file)[1]) != "parsed"
    }
    totals = naive_totals(data, naive_lines(files.values(), "file_id"), error_codes)
    expected = [
        row | {"file_id": row["run_id"], "run_id": files[row["run_id"]]["run_id"]}
        for row in totals
    ]
    with stopping_at("report", 1):
        reconcile_stream(spark, data.dir, out_dir)
    assert_same_rows(reconcile_stream(spark, data.dir, out_dir), expected)


def make_manual_uploads(folder, file_names, **overrides):
    """Write a dataset with one run per file name.

    Each run has a receipt and a two-line invoice: one line matches a billing record and the other is unmatched.
    """
    charges = [
        ["I", "A", service, "01/01/2024", "31/01/2024", "10", "Link"]
        for service in ("service-1", "nowhere")
    ]
    files = [
        package(n, "teak", name, csv_text(LEGACY_DETAIL_HEADER, charges))
        for n, name in enumerate(file_names, 1)
    ]
    receipt = {
        "environment": "prod",
        "provider": "teak",
        "purpose": "reconciliation",
        "move_mode": "move",
    }
    runs = [
        run(
            file["run_id"],
            receipt=receipt | {"source_path": file["path"], "can_run": True},
        )
        for file in files
    ]
    tables = {
        "invoice_files": files,
        "recon_runs": runs,
        "billing_records": [record(7)],
        "match_rules": [rule()],
    }
    return Dataset.write(folder, **tables | overrides)
