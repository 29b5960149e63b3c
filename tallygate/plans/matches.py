"""Jobs that match invoice lines against billing records and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import literal
from tallygate.operators.invoices import investigation, lookups, matching, reports
from tallygate.plans._inputs import load_lines_with_duplicates, load_lines, load_matches
from tallygate.session import materialize
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.billing import (
    CURRENT_MAPPING,
    BillingMapping,
    open_billing,
    take_snapshot,
    validate_schema,
)
from tallygate.sources.tables import read_table, read_tables


def resolve_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's billing period from its invoice, and block unapproved mismatches."""
    return lookups.decide_periods(
        load_lines_with_duplicates(spark, data_dir),
        read_table(spark, data_dir, "recon_runs"),
    )


def read_billing_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mapping: BillingMapping = CURRENT_MAPPING,
) -> DataFrame:
    """Write a billing snapshot using a versioned mapping, along with an audit record."""
    source = open_billing(spark, data_dir)
    output = OutputFolder(spark, out_dir)
    snapshot_df = output.save("billing_snapshot", take_snapshot(source, mapping))
    audit_df = snapshot_df.selectExpr(
        f"{literal(mapping.version)} AS mapping_version",
        f"{literal(validate_schema(source, mapping))} AS schema_fingerprint",
        "count(*) AS row_count",
    )
    output.save("billing_receipt", audit_df)
    return snapshot_df


def candidate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save one billing lookup request per run, along with the identifiers of its lines."""
    lines_df = materialize(
        load_lines(spark, data_dir).select("run_id", *lookups.LINE_IDENTITY)
    )
    output = OutputFolder(spark, out_dir)
    requests_df = output.save(
        "requests",
        lookups.freeze_requests(lines_df, read_table(spark, data_dir, "recon_runs")),
    )
    output.save("request_lines", lookups.request_lines(lines_df, requests_df))
    return requests_df


def verify_candidate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block runs whose lookup response does not match its request or references unknown IDs."""
    return lookups.check_responses(
        *read_tables(spark, data_dir, "run_events", "invoice_rows", "billing_records")
    )


def billing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing candidates for each line and flag those with the highest rule priority."""
    return matching.get_candidates(load_matches(spark, data_dir))


def line_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's match rule, candidate list and eligibility for automatic matching."""
    return matching.get_associations(load_matches(spark, data_dir))


def flag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label line-to-billing pairs by cardinality, so that no line is allocated across customer services."""
    return matching.compute_cardinality(load_matches(spark, data_dir))


def classify_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as automatically matched or unresolved, with a status that gives the reason."""
    return matching.classify(load_matches(spark, data_dir)).select(
        "row_id",
        "run_id",
        "status",
        "candidate_id",
        "supplier_amount",
        "billing_amount",
        "variance",
    )


def billing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing records that are in scope for an invoice but have no matching invoice line."""
    return matching.find_unbilled_records(load_matches(spark, data_dir)).selectExpr(
        "run_id",
        "candidate_id",
        "provider",
        "account",
        "service_id",
        "customer_service_id",
        "billing_amount AS amount",
    )


def raw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every supplier line with its status, plus the billing-only records."""
    return reports.raw(load_matches(spark, data_dir))


def exception_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run's unresolved lines and billing-only records for investigation."""
    matches = load_matches(spark, data_dir)
    exceptions_table = OutputFolder(spark, out_dir).table("exceptions", "run_id")
    exceptions_df = reports.exceptions(
        reports.report_rows(matches)
    ).sortWithinPartitions("run_id")
    exceptions_table.upsert(
        exceptions_df, clearing=matches.deliveries.select("run_id").distinct()
    )
    return exceptions_table.read()


def exception_evidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate investigation evidence, then save the accepted evidence and an audit record per case."""
    classified_df = matching.classify(load_matches(spark, data_dir))
    verdicts_df = investigation.judge_evidence(
        read_table(spark, data_dir, "run_events"), classified_df
    )
    OutputFolder(spark, out_dir).save_all(
        accepted_evidence=investigation.accepted_evidence(verdicts_df),
        case_receipts=investigation.case_receipts(verdicts_df),
    )
    return verdicts_df.select("event_id", "run_id", "case_id", "row_id", "verdict")


def refined_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw report enriched with investigator and human-review fields."""
    return reports.report_set(
        load_matches(spark, data_dir), read_table(spark, data_dir, "run_events")
    )["refined"]


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and amounts by provider, run and match status, with subtotals."""
    return reports.summarize(load_matches(spark, data_dir))
