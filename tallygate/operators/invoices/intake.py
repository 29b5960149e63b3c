"""Catalogue staged packages, validate them against their manifests or receipts, and route them to parsers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.sql import (
    failed_checks,
    is_not_true,
    literal,
    to_named_columns,
    switch,
)
from tallygate.functions.text import file_extension, is_blank
from tallygate.operators.distributed.joins import skew_join
from tallygate.providers import PROVIDERS, Provider
from tallygate.session import materialize

_MANIFEST_CHECKS = {
    "size_bytes": "manifest.size_bytes = size_bytes",
    "sha256": "lower(manifest.sha256) = sha256",
    "selection_scope": "manifest.selection_scope = 'single_invoice'",
    "binding": f"""manifest.period_start <= manifest.period_end AND NOT {is_blank("manifest.account")}
        AND NOT {is_blank("manifest.invoice_id")} AND NOT {is_blank("manifest.parser_contract")}""",
}
_RECEIPT_CHECKS = {
    "environment": "receipt.environment = environment",
    "provider": "receipt.provider = provider",
    "source_path": "receipt.source_path = path",
    "purpose": "receipt.purpose = 'reconciliation'",
    "move_mode": "receipt.move_mode = 'move'",
    "can_run": "receipt.can_run",
}
_SIZE_AND_CHECKSUM_EXPRS = (
    "bigint(length(content)) AS size_bytes",
    "sha2(content, 256) AS sha256",
)


def catalogue(packages: DataFrame, runs: DataFrame, rows: DataFrame) -> DataFrame:
    """List every package with its computed size and checksum, plus the runs that have no source data.

    If a run has multiple files, all are marked `ambiguous` and none is preferred. `first_file_id` references the
    provider's earliest package with identical content, which identifies duplicate uploads. A file flagged `is_lost`
    keeps its ID and path and is marked `missing`, like a run with no source.
    """
    file_columns = ("run_id", "file_id", "provider", "path")
    expected_files = materialize(
        _with_size_and_checksum(packages, *file_columns, "is_lost")
    )
    files = expected_files.filter("NOT is_lost").drop("is_lost")
    run_selections = expected_files.groupBy("run_id").agg(
        *to_named_columns(selection="if(count(*) = 1, 'selected', 'ambiguous')")
    )
    first_file_ids = files.groupBy("provider", "sha256").agg(
        *to_named_columns(first_file_id="min(file_id)")
    )
    entries = skew_join(
        skew_join(files, run_selections, "run_id"),
        first_file_ids,
        ["provider", "sha256"],
    )
    runs_with_source = (
        expected_files.select("run_id").union(rows.select("run_id")).distinct()
    )
    runs_without_source = runs.join(runs_with_source, "run_id", "left_anti").select(
        "run_id", "provider"
    )
    missing = (
        expected_files.filter("is_lost")
        .select(*file_columns)
        .unionByName(runs_without_source, allowMissingColumns=True)
    )
    entries = entries.selectExpr(*files.columns, "selection", "first_file_id")
    return entries.unionByName(
        missing.selectExpr("*", "'missing' AS selection"), allowMissingColumns=True
    )


def check_intake(packages: DataFrame, runs: DataFrame) -> DataFrame:
    """Check each package against its provenance manifest (provider API) or run-start receipt (upload)."""
    problems_expr = f"""CASE
        WHEN intake_mode IS NULL THEN array('run')
        WHEN intake_mode = 'provider_api'
            THEN if(manifest IS NULL, array('manifest'), {failed_checks(_MANIFEST_CHECKS)})
        WHEN run_mode = 'reconciliation'
            THEN if(receipt IS NULL, array('receipt'), {failed_checks(_RECEIPT_CHECKS)})
        ELSE array() END"""
    file_metadata = _with_size_and_checksum(
        packages, "file_id", "run_id", "path", "manifest"
    )
    checked = skew_join(file_metadata, runs, "run_id", "left").selectExpr(
        "*", f"{problems_expr} AS problems"
    )
    return checked.selectExpr(
        "file_id", "run_id", "size(problems) = 0 AS ok", "problems"
    )


def check_manifest_binding(packages: DataFrame, lines: DataFrame) -> DataFrame:
    """For each package with a manifest, count the lines outside the declared account, invoice or period.

    A line with a missing account, invoice or period cannot be verified and counts as a mismatch.
    `bound` is false for a package that produced no lines.
    """
    manifests = packages.filter("manifest IS NOT NULL").select(
        "file_id", "run_id", "manifest"
    )
    scope_checks = {
        "other_account_lines": "supplier_invoice_account = manifest.account",
        "other_invoice_lines": "invoice_id = manifest.invoice_id",
        "other_period_lines": "period_start >= manifest.period_start AND period_end <= manifest.period_end",
    }
    count_exprs = {"line_count": "count(*)"} | {
        name: f"count_if({is_not_true(condition)})"
        for name, condition in scope_checks.items()
    }
    line_counts = (
        skew_join(lines, manifests.drop("run_id"), "file_id")
        .groupBy("file_id")
        .agg(*to_named_columns(**count_exprs))
    )
    package_counts = (
        manifests.drop("manifest")
        .join(line_counts, "file_id", "left")
        .fillna(0, list(count_exprs))
    )
    return package_counts.selectExpr(
        "*", f"line_count > 0 AND {' + '.join(scope_checks)} = 0 AS bound"
    )


def required_members(providers: Sequence[Provider] = PROVIDERS) -> set[str]:
    """Return the member names that `route` requires in a package's `outline`."""
    return {
        provider.required_member for provider in providers if provider.required_member
    }


def route(
    opened_packages: DataFrame, providers: Sequence[Provider] = PROVIDERS
) -> DataFrame:
    """Assign either a `parser_key` or a `reject_code` to each row of an opened package.

    The provider is never inferred: the file extension only selects among that provider's parsers.
    """
    provider_route = switch(
        "provider",
        {p.name: _route_expr(p) for p in providers},
        _reject_route_expr("'UNSUPPORTED_TYPE'"),
    )
    routed = opened_packages.selectExpr(
        "*",
        f"if(reject_code IS NULL, {provider_route}, {_reject_route_expr('reject_code')}) AS route",
    )
    return routed.selectExpr("* EXCEPT (reject_code, route)", "route.*")


def _with_size_and_checksum(packages: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus each package's size and checksum, computed from `content` if not already present."""
    return packages.selectExpr(
        *columns,
        *(
            ("size_bytes", "sha256")
            if "sha256" in packages.columns
            else _SIZE_AND_CHECKSUM_EXPRS
        ),
    )


def _reject_route_expr(code: str) -> str:
    return f"struct(string(NULL) AS parser_key, {code} AS reject_code)"


def _route_expr(provider: Provider) -> str:
    package_extension = file_extension("path")
    extensions = f"array({package_extension})"
    if provider.routes_by_member:
        extensions = f"if({package_extension} = 'zip', transform(outline, name -> {file_extension('name')}), {extensions})"
    routes = {
        extension: literal(parser_key)
        for extension, parser_key in provider.routes.items()
    }
    parsers = (
        f"array_distinct(transform({extensions}, kind -> {switch('kind', routes)}))"
    )
    required_member = provider.required_member
    has_required_member = (
        f"array_contains(outline, {literal(required_member)})"
        if required_member
        else "true"
    )
    return f"""CASE
        WHEN size(array_compact({parsers})) > 1 THEN {_reject_route_expr("'AMBIGUOUS_ROUTE'")}
        WHEN size({parsers}) <> 1 OR get({parsers}, 0) IS NULL THEN {_reject_route_expr("'UNSUPPORTED_TYPE'")}
        WHEN NOT {has_required_member} THEN {_reject_route_expr("'MISSING_MEMBER'")}
        ELSE struct(get({parsers}, 0) AS parser_key, string(NULL) AS reject_code) END"""
