"""Fail-closed validation of change requests.

Requests are validated row by row without a shuffle, so the same functions work for batch and streaming inputs.
`VALID` means well-formed, not authorized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.dates import parse_zoned_timestamp
from tallygate.functions.deep_json import with_parsed_json
from tallygate.functions.json import (
    to_multiset_json,
    is_string,
    to_json_string,
    json_type,
    list_at,
    members_at,
    object_at,
    string_at,
    as_string,
)
from tallygate.functions.sql import (
    evaluate_once,
    is_not_true,
    first_match,
    matching_labels,
    let,
    literal,
)
from tallygate.functions.text import full_match
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.envelopes.prohibited import finding_kinds
from tallygate.operators.envelopes.registry import (
    CANONICAL_NAME,
    SECTION_SCHEMAS,
    VALID,
    Baseline,
)
from tallygate.operators.envelopes.request_schema import schema_errors

MIN_REQUEST_LENGTH = 2
MAX_REQUEST_LENGTH = 32_768
INVALID_ENVELOPE_CODE = "INVALID_EXECUTION_ENVELOPE"


def validate(log: DataFrame, baseline: Baseline) -> DataFrame:
    """Add `valid`, `safe_reason_code` and `errors` to each request in `log`, including redeliveries.

    The parsed `document`, the `mode`, the `operation` and its registry columns are kept for downstream steps.
    """
    # An unknown field's name comes from the request, so it is omitted from the error message.
    field = "if(v.rule IN ('unknown', 'not_object'), v.section, concat(v.section, '.', v.field))"
    field_errors = (
        f"transform({_violations()}, v -> concat({field}, ' breaks the rule ', v.rule))"
    )
    content_errors = f"transform({finding_kinds('payload')}, kind -> 'request holds prohibited content: ' || kind)"
    has_valid_length = (
        f"length(payload) BETWEEN {MIN_REQUEST_LENGTH} AND {MAX_REQUEST_LENGTH}"
    )
    all_errors = (
        f"array_distinct(concat({schema_errors()}, {field_errors}, {content_errors}))"
    )
    parsed = _parse_requests(
        log, baseline, f"CASE WHEN {has_valid_length} THEN payload END"
    )
    requests = evaluate_once(
        parsed, flaws=f"CASE WHEN members IS NOT NULL THEN {all_errors} END"
    )

    # (code, condition, errors) in priority order; the first matching condition applies.
    rejection_rules = (
        (
            INVALID_ENVELOPE_CODE,
            "document IS NULL",
            "array('request is not one JSON value of an allowed size')",
        ),
        (
            baseline.code,
            literal(baseline.code != VALID),
            "array('the operation registry cannot be used')",
        ),
        (
            INVALID_ENVELOPE_CODE,
            "members IS NULL",
            "array('request is not a JSON object')",
        ),
        (
            "UNSUPPORTED_OPERATION",
            f"snapshot_id IS NULL AND {full_match('operation', CANONICAL_NAME)}",
            "array('operation is not in the registry')",
        ),
        (INVALID_ENVELOPE_CODE, "size(flaws) > 0 OR flaws IS NULL", "flaws"),
        (
            "GENERIC_EXECUTE_NOT_PRODUCTION_PATH",
            "mode = 'execute'",
            "array('writes must use mode execute_explicit')",
        ),
    )
    code = first_match(
        *((code, condition) for code, condition, _ in rejection_rules), otherwise=VALID
    )
    error_cases = " ".join(
        f"WHEN {condition} THEN {errors}" for _, condition, errors in rejection_rules
    )
    return requests.selectExpr(
        "* EXCEPT (flaws)",
        f"{code} AS safe_reason_code",
        f"safe_reason_code = '{VALID}' AS valid",
        f"CASE {error_cases} ELSE array() END AS errors",
    )


def find_field_violations(log: DataFrame, baseline: Baseline) -> DataFrame:
    """Return operation contract violations, one row per request, section, field and rule."""
    matched_requests = _parse_requests(log, baseline).filter("snapshot_id IS NOT NULL")
    return matched_requests.selectExpr(
        "message_id", f"inline({_violations()})"
    ).distinct()


def find_advisories(validated: DataFrame) -> DataFrame:
    """Return `(message_id, field, advisory)` warnings for valid requests. Advisories do not affect validity."""

    def flag_fields(section: str, advisory: str, condition: str) -> str:
        fields = f"map_keys(map_filter({members_at('document', section)}, (name, value) -> {condition}))"
        return f"transform(coalesce({fields}, array()), name -> ('{section}.' || name, '{advisory}'))"

    def flag_enum_mismatches(section: str) -> str:
        choices = f"try_element_at({section}_contract.properties, name).enum"
        return flag_fields(
            section,
            "not_a_listed_choice",
            f"NOT array_contains({choices}, {to_json_string('value')})",
        )

    parameter = f"try_element_at({members_at('document', 'parameters')}, name)"
    conflict_advisories = flag_fields(
        "intended_state",
        "contradicts_parameter",
        f"{to_multiset_json('value')} <> {to_multiset_json(parameter)}",
    )
    approved_at = string_at("document", "approval.approved_at")
    timestamp_advisories = f"""if({approved_at} IS NOT NULL AND {parse_zoned_timestamp(approved_at)} IS NULL,
        array(('approval.approved_at', 'not_a_zoned_time')), array())"""
    advisories = ", ".join(
        [
            *map(flag_enum_mismatches, SECTION_SCHEMAS),
            conflict_advisories,
            timestamp_advisories,
        ]
    )
    return (
        validated.filter("valid")
        .selectExpr("message_id", f"inline(concat({advisories})) AS (field, advisory)")
        .distinct()
    )


def _parse_requests(
    log: DataFrame, baseline: Baseline, payload_expr: str = "payload"
) -> DataFrame:
    requests = with_parsed_json(log.filter("direction = 'request'"), payload_expr)
    requests = evaluate_once(
        requests,
        members=object_at("document"),
        mode=string_at("document", "mode"),
        operation=string_at("document", "operation"),
    )
    return skew_join(requests, baseline.operations, "operation", "left")


def _violations() -> str:
    """Build a SQL array of `(section, field, rule)` violations. Only `intended_state` is checked even when absent."""
    should_check = {
        "parameters": "map_contains_key(members, 'parameters')",
        "intended_state": "true",
    }
    sections = (
        f"if(snapshot_id IS NOT NULL AND {should_check[section]}, {_section_violations(section)}, array())"
        for section in SECTION_SCHEMAS
    )
    return f"concat({', '.join(sections)})"


def _section_violations(section: str) -> str:
    def build_violation(field: str, rule: str) -> str:
        return f"struct('{section}' AS section, {field} AS field, {rule} AS rule)"

    rule = f"try_element_at({section}_contract.properties, member.key)"
    violated_rules = let("spec", rule, _violated_rules("member.value", "spec"))
    missing_fields = f"array_except({section}_contract.required, map_keys(given))"
    field_violations = f"""concat(
        transform({missing_fields}, name -> {build_violation("name", "'required'")}),
        flatten(transform(map_entries(given),
            member -> transform({violated_rules}, name -> {build_violation("member.key", "name")}))))"""
    non_object_violation = build_violation("''", "'not_object'")
    return let(
        "given",
        members_at("document", section),
        f"if(given IS NULL, array({non_object_violation}), {field_violations})",
    )


def _violated_rules(value: str, rule: str) -> str:
    """Build a SQL array of the rules a field violates. A type mismatch suppresses the others; `enum` is advisory."""
    expects_string = f"{rule}.type = 'string'"
    expects_array = f"{rule}.type = 'array'"
    # A pattern that does not compile returns null here, so it matches nothing.
    matches_pattern = rf"regexp_instr({as_string(value)}, concat('\\A(?:', {rule}.pattern, ')\\z')) = 1"
    violation_conditions = {
        "const": f"{rule}.const <> {to_json_string(value)}",
        "length": f"{expects_string} AND length({as_string(value)}) > {rule}.max_length",
        "pattern": f"{expects_string} AND {rule}.pattern IS NOT NULL AND {is_not_true(matches_pattern)}",
        "max_items": f"{expects_array} AND size({list_at(value)}) > {rule}.max_items",
        "item_type": f"{expects_array} AND exists({list_at(value)}, item -> item IS NULL OR NOT {is_string('item')})",
    }
    return f"""CASE WHEN {rule} IS NULL THEN array('unknown')
        WHEN {rule}.type <> 'null' AND {rule}.type = {json_type(value)} THEN {matching_labels(violation_conditions)}
        ELSE array('type') END"""
