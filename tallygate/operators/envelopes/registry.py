"""Operation registries: validate snapshots, flatten the valid ones and report drift from the baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygate.functions.deep_json import with_parsed_json
from tallygate.functions.json import (
    to_canonical_json,
    equals_constant,
    to_json_string,
    list_at,
    members_at,
    object_at,
    string_at,
    as_string,
    value_at,
)
from tallygate.functions.sql import (
    evaluate_once,
    failed_checks,
    first_match,
    literal,
    to_named_columns,
)
from tallygate.functions.text import full_match
from tallygate.operators.distributed.joins import skew_join
from tallygate.session import materialize

VALID = "VALID"
CANONICAL_NAME = "[a-z][a-z0-9_]{0,63}"
TOOL_PREFIX = "m365_graph_"
DEFAULT_MAX_LENGTH = 512
DEFAULT_MAX_ITEMS = 64
IS_READY = "implemented AND NOT (status <=> 'blocked')"

# Request sections that an operation constrains, mapped to the registry key that holds their schema.
SECTION_SCHEMAS = {
    "parameters": "parameter_schema",
    "intended_state": "intended_state_schema",
}

# Required top-level registry values, as JSON literals.
_REGISTRY_CONSTANTS = {
    "schema_version": '"1.0"',
    "future_write_tool_model": '"explicit_per_operation_tools"',
    "generic_execute_production_allowed": "false",
}


@dataclass(frozen=True)
class Baseline:
    """The approved registry's validation `code` and `operations` (empty unless the registry is valid)."""

    code: str
    operations: DataFrame


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's validation `code`, its `problems` and, if it is valid, its operation `definitions`."""
    top_level_checks = {
        key: equals_constant("document", key, constant)
        for key, constant in _REGISTRY_CONSTANTS.items()
    }
    top_level_checks["operations"] = "declared IS NOT NULL"
    operation_errors = f"""flatten(transform(map_entries(declared),
        entry -> transform({_operation_errors("entry.key", "entry.value")}, name -> entry.key || '.' || name)))"""
    problems = f"""CASE WHEN document IS NULL THEN array('unreadable')
        WHEN {object_at("document")} IS NULL THEN array('structure')
        ELSE sort_array(array_union({failed_checks(top_level_checks)}, coalesce({operation_errors}, array()))) END"""
    code = first_match(
        ("DEPENDENCY_UNAVAILABLE", "document IS NULL"),
        ("INVALID_OPERATION_REGISTRY", "size(problems) > 0"),
        otherwise=VALID,
    )
    parsed = with_parsed_json(snapshots, "registry")
    parsed = parsed.selectExpr(
        "*", f"{members_at('document', 'operations')} AS declared"
    )
    return evaluate_once(parsed, problems=problems).selectExpr(
        "* EXCEPT (registry, document, declared)",
        f"{code} AS code",
        "CASE WHEN size(problems) = 0 THEN size(declared) END AS operation_count",
        "CASE WHEN size(problems) = 0 THEN declared END AS definitions",
    )


def operations(validated: DataFrame) -> DataFrame:
    """Return one row per operation in each valid registry, with a contract for each constrained section."""
    string_fields = ("status", "target_type", "target_lifecycle", "duplicate_behavior")
    array_fields = ("supplied_risk_levels", "idempotency_key_fields")
    return validated.selectExpr(
        "*", "explode(definitions) AS (operation, definition)"
    ).selectExpr(
        "snapshot_id",
        "operation",
        f"{equals_constant('definition', 'implemented', 'true')} AS implemented",
        *(f"{string_at('definition', name)} AS {name}" for name in string_fields),
        *(f"{_string_array_at(name)} AS {name}" for name in array_fields),
        *(
            f"{_contract(schema)} AS {section}_contract"
            for section, schema in SECTION_SCHEMAS.items()
        ),
    )


def field_rules(registry_operations: DataFrame) -> DataFrame:
    """Return one row per declared field of each operation and section, with its validation rules."""
    sections = ", ".join(
        f"'{section}', {section}_contract" for section in SECTION_SCHEMAS
    )
    return (
        registry_operations.selectExpr(
            "*", f"stack({len(SECTION_SCHEMAS)}, {sections}) AS (section, contract)"
        )
        .selectExpr("*", "explode(contract.properties) AS (field, rule)")
        .selectExpr(
            "snapshot_id",
            "operation",
            "section",
            "field",
            "array_contains(contract.required, field) AS required",
            "rule.*",
        )
    )


def load_baseline(snapshots: DataFrame) -> Baseline:
    """Validate the snapshot with the lowest id and materialize it for reuse across requests."""
    validated = materialize(
        validate_snapshots(snapshots.orderBy("snapshot_id").limit(1))
    )
    code_row = validated.select("code").first()
    return Baseline(
        code_row.code if code_row else "DEPENDENCY_UNAVAILABLE",
        materialize(operations(validated)),
    )


def write_windows(snapshots: DataFrame) -> DataFrame:
    """Return the time intervals in which each environment allowed each operation.

    An interval starts at a snapshot that allows the operation and ends at the environment's next snapshot, if any.
    """
    allowed_until = "lead(taken_at) OVER (PARTITION BY environment ORDER BY taken_at, snapshot_id) AS allowed_until"
    validated = materialize(
        validate_snapshots(snapshots.selectExpr("*", allowed_until)).filter(
            "write_gate"
        )
    )
    ready = operations(validated).filter(IS_READY).select("snapshot_id", "operation")
    enabled = validated.join(ready, "snapshot_id").filter(
        "array_contains(enabled_operations, operation)"
    )
    return enabled.selectExpr(
        "environment", "operation", "taken_at AS allowed_from", "allowed_until"
    )


def drift(snapshots: DataFrame) -> DataFrame:
    """Return the tools, operations and flags that differ between each snapshot and the baseline."""
    parsed = with_parsed_json(snapshots, "registry")
    entry_maps = {
        "tool": "map_from_entries(transform(array_distinct(array_compact(tools)), tool -> struct(tool, '')))",
        "operation": _normalize_members(members_at("document", "operations")),
        "flag": _normalize_members(
            f"map_filter({members_at('document')}, (name, value) -> name <> 'operations')"
        ),
    }
    map_args = ", ".join(
        f"'{kind}', coalesce({entries}, map())" for kind, entries in entry_maps.items()
    )
    snapshot_entries = materialize(
        parsed.selectExpr(
            "snapshot_id", "environment", f"explode(map({map_args})) AS (kind, entries)"
        )
    )
    baseline = snapshot_entries.groupBy("kind").agg(
        *to_named_columns(approved="min_by(entries, snapshot_id)")
    )
    change_type = first_match(
        ("missing", "seen IS NULL"),
        ("extra", "expected IS NULL"),
        ("changed", "seen <> expected"),
    )
    changes = (
        f"map_zip_with(approved, entries, (name, expected, seen) -> {change_type})"
    )
    compared = skew_join(snapshot_entries, baseline, "kind").selectExpr(
        "*", f"explode({changes}) AS (name, drift)"
    )
    return compared.filter("drift IS NOT NULL").select(
        "snapshot_id", "kind", "name", "environment", "drift"
    )


def _normalize_members(members: str) -> str:
    return f"transform_values({members}, (name, value) -> {to_canonical_json('value')})"


def _operation_errors(name: str, definition: str) -> str:
    name_check = {"name": full_match(name, CANONICAL_NAME)}
    disabled_flags = ("enabled_by_default", "generic_execute_production_allowed")
    tool = string_at(definition, "future_production_tool")
    checks = {
        "implemented": f"to_json({value_at(definition, 'implemented')}) IN ('true', 'false')",
        "future_production_tool": f"{tool} = {literal(TOOL_PREFIX)} || {name}",
        **{flag: equals_constant(definition, flag, "false") for flag in disabled_flags},
        **{
            key: equals_constant(definition, f"{key}.additionalProperties", "false")
            for key in SECTION_SCHEMAS.values()
        },
    }
    non_object_errors = failed_checks(name_check | {"structure": "false"})
    return f"if({object_at(definition)} IS NULL, {non_object_errors}, {failed_checks(name_check | checks)})"


def _string_array_at(path: str) -> str:
    return f"transform({list_at('definition', path)}, item -> {as_string('item')})"


def _contract(schema: str) -> str:
    rule = f"""struct(
        {string_at("spec", "type")} AS type,
        {to_json_string(value_at("spec", "const"))} AS const,
        transform({list_at("spec", "enum")}, choice -> {to_json_string("choice")}) AS enum,
        coalesce({value_at("spec", "maxLength", "bigint")}, {DEFAULT_MAX_LENGTH}) AS max_length,
        {string_at("spec", "pattern")} AS pattern,
        coalesce({value_at("spec", "maxItems", "bigint")}, {DEFAULT_MAX_ITEMS}) AS max_items)"""
    required = _string_array_at(f"{schema}.required")
    properties = members_at("definition", f"{schema}.properties")
    return f"""struct(coalesce(array_compact({required}), array()) AS required,
        transform_values({properties}, (field, spec) -> {rule}) AS properties)"""
