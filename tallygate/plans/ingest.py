"""Jobs that catalogue, validate, unpack, route and parse staged invoice packages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.sql import is_in
from tallygate.operators.distributed.sizing import ensure_parallelism
from tallygate.operators.invoices import intake
from tallygate.operators.invoices.parsing import parse_packages, text_types
from tallygate.providers import PROVIDERS, Provider
from tallygate.session import run_concurrently
from tallygate.sinks.folders import stored
from tallygate.sinks.tables import OutputFolder
from tallygate.sources import archives
from tallygate.sources.landing import LandingZone
from tallygate.sources.layouts import LAYOUTS
from tallygate.sources.provider_rules import load_providers
from tallygate.sources.tables import read_table, read_tables

_SERVICE_COLUMNS = (
    "invoice_id",
    "supplier_invoice_account AS account",
    "service_id_normalized AS service_id",
)
_CHARGE_COLUMNS = ("description", "period_start", "period_end", "amount")


def index_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Catalogue the landing zone with sizes and checksums; report ambiguous, duplicate and missing packages.

    If `landing_dir` is omitted, the packages in the `invoice_files` table are staged and catalogued.
    """
    zone = (
        LandingZone(spark, landing_dir)
        if landing_dir
        else LandingZone.of(_read_packages(spark, data_dir))
    )
    runs, rows = read_tables(spark, data_dir, "recon_runs", "invoice_rows")
    return OutputFolder(spark, out_dir).save(
        "catalogue", intake.catalogue(zone.packages(), runs, rows)
    )


def verify_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each package against its provenance manifest or run-start receipt."""
    return intake.check_intake(
        *read_tables(spark, data_dir, "invoice_files", "recon_runs")
    )


def verify_manifest_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each package contains exactly the account, invoice and period declared in its manifest."""
    packages = read_table(spark, data_dir, "invoice_files").filter(
        "manifest IS NOT NULL"
    )
    return intake.check_manifest_binding(
        packages, parse_packages(ensure_parallelism(packages)).lines()
    )


def unpack_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and unpack all archives, writing the safe members and one unpack record per archive."""
    packages = read_table(spark, data_dir, "invoice_files").filter(archives.IS_ARCHIVE)
    unpacked = stored(
        archives.open_packages(
            ensure_parallelism(packages.select("file_id", "path", "content"))
        )
    )
    saved = OutputFolder(spark, out_dir).save_all(
        members=archives.archive_members(unpacked),
        unpack_records=archives.unpack_records(unpacked),
    )
    return saved["members"].drop("content")


def route_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each package a parser or a rejection code."""
    packages = read_table(spark, data_dir, "invoice_files").selectExpr(
        "file_id",
        "provider",
        "path",
        f"if({archives.IS_ARCHIVE}, content, X'') AS content",
    )
    unpacked = archives.open_packages(
        ensure_parallelism(packages), intake.required_members()
    ).filter("is_first")
    return intake.route(unpacked).select(
        "file_id", "provider", "parser_key", "reject_code"
    )


def parse_folder(
    spark: SparkSession,
    input_dir: str,
    out_dir: str | None = None,
    provider: str | None = None,
    providers: Sequence[Provider] = PROVIDERS,
) -> DataFrame:
    """Parse the packages in a folder; write lines and warnings as JSON, plus accounting and quarantine tables.

    Pass `provider` for a folder of one supplier's files, or omit it if there is one subfolder per supplier.
    CSV and pipe-delimited files can be any size, whether uncompressed or zipped.
    """
    zone = LandingZone(spark, input_dir, provider)
    ranges = zone.ranges(zone.listing(), text_types(providers=providers))
    parsed = parse_packages(
        zone.packages(checksums=False), providers=providers, ranges=ranges
    )
    out = OutputFolder(spark, out_dir)
    accounting, *_ = run_concurrently(
        spark,
        partial(out.save, "accounting", parsed.accounting),
        partial(out.save, "quarantine", parsed.quarantine()),
        partial(out.table("lines", file_format="json").replace, parsed.lines()),
        partial(out.table("warnings", file_format="json").replace, parsed.warnings()),
    )
    return accounting.drop("path", "rounding_difference")


def parse_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage every package in the `invoice_files` table as a file and parse the resulting folder."""
    zone = LandingZone.of(_read_packages(spark, data_dir))
    return parse_folder(
        spark, zone.root, out_dir, providers=load_providers(spark, data_dir)
    )


def ingest_record_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse zipped record families, with normalised service ids and account-level charges."""
    lines = _ingest(spark, data_dir, out_dir, "record_archive")
    return lines.selectExpr(
        "file_id",
        "member",
        "source_row",
        "service_id_raw",
        *_SERVICE_COLUMNS,
        "alternate_id",
        *_CHARGE_COLUMNS,
    )


def ingest_detail_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse current and legacy detail CSV invoices into a common line schema."""
    lines = _ingest(spark, data_dir, out_dir, "detail_csv")
    return lines.selectExpr(
        "file_id", "source_row", *_SERVICE_COLUMNS, "alternate_id", *_CHARGE_COLUMNS
    )


def ingest_voice_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse tagged voice records, uncompressed or zipped, into service and withdrawn-usage lines."""
    lines = _ingest(spark, data_dir, out_dir, "voice_records")
    return lines.selectExpr(
        "file_id",
        "member",
        "source_row",
        "record_family",
        *_SERVICE_COLUMNS,
        *_CHARGE_COLUMNS,
    )


def ingest_page_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract service lines from the page text of PDF invoices; summary-only documents produce no lines."""
    lines = _ingest(spark, data_dir, out_dir, "page_text")
    return lines.selectExpr(
        "file_id", "source_page", "source_row", *_SERVICE_COLUMNS, *_CHARGE_COLUMNS
    )


def ingest_issue_month_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse CSV invoices that bill for their month of issue; folder labels are kept for tracing only."""
    lines = _ingest(spark, data_dir, out_dir, "issue_month_csv")
    return lines.selectExpr(
        "file_id",
        "source_row",
        "trace_label",
        *_SERVICE_COLUMNS,
        "alternate_id",
        *_CHARGE_COLUMNS,
    )


def ingest_prior_month_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse CSV invoices that bill for the month before the invoice date, including discounts."""
    lines = _ingest(spark, data_dir, out_dir, "prior_month_csv")
    return lines.selectExpr(
        "file_id", "source_row", *_SERVICE_COLUMNS, "alternate_id", *_CHARGE_COLUMNS
    )


def ingest_workbook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse spreadsheet invoices, split shared infrastructure charges and round each line on its own."""
    lines = _ingest(spark, data_dir, out_dir, "workbook")
    return lines.selectExpr(
        "file_id",
        "source_row",
        "component",
        *_SERVICE_COLUMNS,
        "alternate_id",
        *_CHARGE_COLUMNS,
    )


def _read_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "invoice_files"))


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, parser_key: str
) -> DataFrame:
    """Run one parser over its suppliers' packages; write lines, quarantine, and per-file and per-member accounting."""
    providers = load_providers(spark, data_dir)
    provider_names = [
        provider.name
        for provider in providers
        if parser_key in provider.routes.values()
    ]
    layouts = [layout for layout in LAYOUTS if layout.parser_key == parser_key]
    parsed = parse_packages(
        _read_packages(spark, data_dir).filter(is_in("provider", provider_names)),
        layouts,
        providers,
    )
    saved = OutputFolder(spark, out_dir).save_all(
        lines=parsed.lines(),
        quarantine=parsed.quarantine(),
        accounting=parsed.accounting,
        member_accounting=parsed.member_accounting(),
    )
    return saved["lines"]
