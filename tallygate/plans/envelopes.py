"""Jobs that process the raw request and result log and the operation registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.distributed.sizing import ensure_parallelism
from tallygate.operators.envelopes import (
    chains,
    identity,
    prohibited,
    registry,
    tokens,
    validation,
)
from tallygate.session import run_concurrently, materialize
from tallygate.sinks.tables import OutputFolder
from tallygate.sources.tables import read_table


def validate_envelopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a validation result for every request, and quarantine the rejected ones with their errors.

    The quarantine table stores message ids but no payloads, since a rejected payload may contain secrets.
    """
    validated = validation.validate(*_load_log_and_baseline(spark, data_dir))
    out = OutputFolder(spark, out_dir)
    output_columns = ("message_id", "valid", "safe_reason_code", "errors")
    verdicts = out.save(
        "verdicts",
        validated.select(*output_columns, "ticket_id", "logged_at").distinct(),
    )
    out.save("quarantined_requests", verdicts.filter("NOT valid").drop("valid"))
    return verdicts.select(*output_columns)


def validate_registries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every registry snapshot, and write the operations and field rules of the valid ones."""
    validated = materialize(
        registry.validate_snapshots(read_table(spark, data_dir, "registry_snapshots"))
    )
    operations = registry.operations(validated)
    OutputFolder(spark, out_dir).save_all(
        operations=operations, field_rules=registry.field_rules(operations)
    )
    return validated.select("snapshot_id", "code", "problems", "operation_count")


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tools, operations and flags that are missing, extra or changed relative to the baseline."""
    return registry.drift(read_table(spark, data_dir, "registry_snapshots"))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request field that violates a parameter or intended-state rule of its operation."""
    return validation.find_field_violations(*_load_log_and_baseline(spark, data_dir))


def request_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-blocking issues: unlisted choices, states that contradict parameters and undated approvals."""
    return validation.find_advisories(
        validation.validate(*_load_log_and_baseline(spark, data_dir))
    )


def scan_prohibited_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secret-like names, secret-like values and oversized strings in all logged messages."""
    return prohibited.locate_findings(_read_envelope_log(spark, data_dir))


def measure_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each message's nesting depth and longest key and string, to show what parsers must support."""
    return tokens.compute_payload_sizes(_read_envelope_log(spark, data_dir))


def fingerprint_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each requested change; the fingerprint changes if and only if the plan does."""
    return identity.compute_plan_fingerprints(
        validation.validate(*_load_log_and_baseline(spark, data_dir))
    )


def flag_duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag write requests that reuse an idempotency key for the same operation, without dropping any."""
    return identity.flag_duplicate_writes(
        validation.validate(*_load_log_and_baseline(spark, data_dir))
    )


def check_result_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every result matches its request's identity; find unanswered requests and orphan results."""
    return identity.build_binding_report(
        identity.parse_messages(_read_envelope_log(spark, data_dir), with_claims=False)
    )


def audit_request_chains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trace each change from planning to verification, and write findings for skipped steps or substituted values."""
    linked_requests, messages = run_concurrently(
        spark,
        lambda: chains.link_requests(
            validation.validate(*_load_log_and_baseline(spark, data_dir))
        ),
        lambda: identity.parse_messages(_read_envelope_log(spark, data_dir)),
    )
    return OutputFolder(spark, out_dir).save(
        "chain_findings",
        chains.audit_chains(linked_requests, identity.bind_results(messages)),
    )


def _read_envelope_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "envelope_log"))


def _load_log_and_baseline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, registry.Baseline]:
    return _read_envelope_log(spark, data_dir), registry.load_baseline(
        read_table(spark, data_dir, "registry_snapshots")
    )
