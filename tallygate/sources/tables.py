"""The thirteen input tables and their declared schemas. No schema is ever inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NAMED_VALUES_TYPE = "array<struct<name: string, value: string>>"
MANIFEST_TYPE = """struct<account: string, invoice_id: string, period_start: date, period_end: date,
    parser_contract: string, size_bytes: bigint, sha256: string, selection_scope: string>"""

SCHEMAS = {
    "recon_runs": """
        run_id bigint, provider string, environment string, run_mode string, intake_mode string,
        started_at timestamp, requested_start date, requested_end date,
        period_override struct<reason: string, actor: string, expires_at: string>,
        receipt struct<environment: string, provider: string, source_path: string, purpose: string,
                       move_mode: string, can_run: boolean>,
        persist_core boolean, persist_resolutions boolean""",
    "invoice_files": f"""
        file_id bigint, run_id bigint, provider string, path string, arrived_at timestamp,
        content binary, pages array<string>, manifest {MANIFEST_TYPE}""",
    "invoice_rows": f"""
        row_id bigint, run_id bigint, provider string, invoice_id string, invoice_date date,
        supplier_invoice_account string, service_provider_account string, metadata_account string,
        customer_billing_account string, source_file string, source_row bigint, record_family string,
        service_id string, alternate_id string, description string, period_start date, period_end date,
        amount_text string, suppress_reason string, source_fields {NAMED_VALUES_TYPE}, loaded_at timestamp""",
    "billing_records": """
        candidate_id bigint, provider string, account string, service_id string, alternate_id string,
        customer_service_id string, period_start date, period_end date, amount decimal(18,6),
        updated_at timestamp""",
    "match_rules": """
        rule_id string, provider string, mapping_version string, priority int, account_type string,
        identifier_type string, rule_status string, allow_shared_candidate boolean""",
    "run_events": """
        event_id bigint, run_id bigint, ts timestamp, kind string, stage_no int, status string,
        path string, sha256 string, size_bytes bigint,
        binding struct<schema_version: string, environment: string, run_ref: string,
                       mapping_version: string, schema_fingerprint: string, input_hash: string,
                       account: string>,
        row_id bigint, candidate_id bigint, case_id string, query_no int, actor string,
        decision string, note string""",
    "tickets": """
        ticket_id bigint, ticket_table string, sys_id string, ticket_number string, environment string,
        opened_at timestamp, status string, assigned_to string, description string,
        formal_approval string, in_scope boolean, customer_ids array<string>, operations array<string>,
        targets array<string>, identifier_type string, resource_id string,
        missing_fields array<string>, ambiguities array<string>""",
    "ticket_events": f"""
        event_id bigint, ticket_id bigint, ts timestamp, kind string, poll_id string, state string,
        expected_version int, reason_code string, actor string, channel string, fingerprint string,
        planned struct<target: string, operation: string, intended_state: string>,
        gates array<boolean>, claim_id string, attempt_id string, ref_id bigint, expires_at timestamp,
        binding struct<fingerprint: string, assertion_id: string, assertion_sha256: string,
                       issued_at: timestamp, expires_at: timestamp>,
        facts {NAMED_VALUES_TYPE}, match_count int, delivered boolean""",
    "tenant_map": """
        mapping_id bigint, customer_id string, tenant_id string, active boolean,
        automation_enabled boolean, token_tenant_id string, organization_id string,
        allowed_operations array<string>, approvers array<string>""",
    "directory_objects": """
        object_id string, tenant_id string, object_type string, display_name string,
        user_principal_name string, immutable_create_key string, account_enabled boolean,
        privileged boolean, role_assignable boolean, has_mailbox boolean, assigned array<string>""",
    "registry_snapshots": """
        snapshot_id bigint, environment string, taken_at timestamp, write_gate boolean,
        enabled_operations array<string>, tools array<string>, registry string""",
    "envelope_log": """
        message_id bigint, ticket_id bigint, direction string, logged_at timestamp, payload string""",
    "ticket_texts": "text_id bigint, ticket_id bigint, written_at timestamp, kind string, body string",
}
MAX_BATCH_BYTES = 16 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `source_dir`, with the declared schema of the table `name`."""
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(source_dir)
