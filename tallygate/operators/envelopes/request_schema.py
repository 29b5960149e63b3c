"""Strict change request schema, defined as declarative rules and compiled into a single error column.

The rules read the request's top-level `members` (a map of variants) and its operation's registry columns:
`target_type`, `target_lifecycle` and `supplied_risk_levels`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from tallygate.functions.json import is_string, object_at, string_at, as_string
from tallygate.functions.sql import (
    failed_checks,
    is_not_true,
    matching_labels,
    let,
    literal,
    is_in,
    switch,
)
from tallygate.functions.text import full_match
from tallygate.operators.envelopes.registry import CANONICAL_NAME

IDENTIFIER_TYPES = ("object_id", "user_principal_name", "immutable_create_key")
ID_PATTERN = "[A-Za-z0-9][A-Za-z0-9._:-]{0,127}"


class Rule(NamedTuple):
    """A field validation rule: a description of the expected value and a function that builds the SQL predicate."""

    expected: str
    test: Callable[[str], str]


def _string_rule(expected: str, predicate: Callable[[str], str]) -> Rule:
    return Rule(
        expected, lambda value: f"{is_string(value)} AND {predicate(as_string(value))}"
    )


def _regex_rule(expected: str, pattern: str) -> Rule:
    return _string_rule(expected, lambda text: full_match(text, pattern))


def _enum_rule(*choices: str) -> Rule:
    return _string_rule(" or ".join(choices), lambda text: is_in(text, choices))


def _is_guid(text: str) -> str:
    digits = f"replace(btrim(replace(replace({text}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', '')"
    return full_match(digits, "(?!0{32})[0-9a-fA-F]{32}")


def _matches_lifecycle(value: str) -> str:
    return switch(
        "target_lifecycle",
        {"existing": _GUID_RULE.test(value), "create": f"is_variant_null({value})"},
    )


# Format rules for request values.
_ID_RULE = _regex_rule("an id", ID_PATTERN)
_SAFE_TEXT_RULE = _regex_rule("safe text", "[A-Za-z0-9][A-Za-z0-9 ._:@/#-]{0,255}")
_DIGEST_RULE = _regex_rule("a SHA-256 digest", "[a-f0-9]{64}")
_SYS_ID_RULE = _regex_rule("32 hex digits", "[0-9a-fA-F]{32}")
_SIGNED_TOKEN_RULE = _string_rule(
    "32 to 8,192 characters", lambda text: f"length({text}) BETWEEN 32 AND 8192"
)
_GUID_RULE = _string_rule("a GUID", _is_guid)
_VERSION_RULE = _enum_rule("1.0")

# Required keys for each mode.
_COMMON_KEYS = (
    "schema_version",
    "mode",
    "request_id",
    "correlation_id",
    "ticket",
    "customer",
    "cmdb_tenant_id",
    "tenant_assertion",
    "operation",
    "operation_schema_version",
    "target",
    "intended_state",
)
_PLANNING_KEYS = (*_COMMON_KEYS, "parameters", "risk")
_BINDING_KEYS = (*_PLANNING_KEYS, "attempt_id", "plan", "approval", "claim")
_EXECUTION_KEYS = (*_BINDING_KEYS, "execution_binding")
_OUTCOME_KEYS = ("claim_id", "state_version", "write_attempted")
REQUIRED_KEYS = {
    "planning": _PLANNING_KEYS,
    "execution_binding": _BINDING_KEYS,
    "execute": _EXECUTION_KEYS,
    "execute_explicit": _EXECUTION_KEYS,
    "verify_only": (*_COMMON_KEYS, "attempt_id", *_OUTCOME_KEYS),
    "verify_explicit": (*_EXECUTION_KEYS, *_OUTCOME_KEYS, "execution_tenant_assertion"),
}
OPTIONAL_KEYS = {"verify_only": ("parameters",)}

SCALAR_RULES: Mapping[str, Rule] = {
    "schema_version": _VERSION_RULE,
    "mode": _enum_rule(*REQUIRED_KEYS),
    "request_id": _ID_RULE,
    "correlation_id": _ID_RULE,
    "cmdb_tenant_id": _GUID_RULE,
    "operation": _regex_rule("a canonical name", CANONICAL_NAME),
    "operation_schema_version": _VERSION_RULE,
    "risk": _string_rule(
        "a risk level of the operation",
        lambda text: f"array_contains(supplied_risk_levels, {text})",
    ),
    "attempt_id": _ID_RULE,
    "claim_id": _SAFE_TEXT_RULE,
    "state_version": _SAFE_TEXT_RULE,
    "write_attempted": _enum_rule("no", "yes", "unknown"),
}

# Nested objects must have exactly these keys.
OBJECT_RULES: Mapping[str, Mapping[str, Rule]] = {
    "ticket": {
        "table": _enum_rule("incident", "sc_req_item"),
        "sys_id": _SYS_ID_RULE,
        "number": _SAFE_TEXT_RULE,
        "state_version": _SAFE_TEXT_RULE,
    },
    "customer": {
        "id": _SAFE_TEXT_RULE,
        "name": _SAFE_TEXT_RULE,
        "cmdb_record_id": _SAFE_TEXT_RULE,
        "automation_enabled": Rule("true", lambda value: f"to_json({value}) = 'true'"),
    },
    "tenant_assertion": {"assertion": _SIGNED_TOKEN_RULE},
    "target": {
        "object_type": _string_rule(
            "the operation's target type", lambda text: f"{text} = target_type"
        ),
        "identifier_type": _enum_rule(*IDENTIFIER_TYPES),
        "identifier": _SAFE_TEXT_RULE,
        "resolved_object_id": Rule(
            "a GUID, or null for an object to create", _matches_lifecycle
        ),
    },
    "plan": {
        "work_note_id": _SAFE_TEXT_RULE,
        "fingerprint": _DIGEST_RULE,
        "operation_schema_version": _VERSION_RULE,
    },
    "approval": {
        "activity_id": _SAFE_TEXT_RULE,
        "approver_id": _SAFE_TEXT_RULE,
        "approver_source": _enum_rule("servicenow"),
        "approved_at": _string_rule(
            "at most 64 characters", lambda text: f"length({text}) <= 64"
        ),
        "plan_fingerprint": _string_rule(
            "the plan's fingerprint",
            lambda text: f"{text} = {string_at('members.plan', 'fingerprint')}",
        ),
        "approval_policy_version": _SAFE_TEXT_RULE,
    },
    "claim": {"assertion": _SIGNED_TOKEN_RULE},
    "execution_binding": {
        "request_id": _ID_RULE,
        "fingerprint": _DIGEST_RULE,
        "assertion": _SIGNED_TOKEN_RULE,
    },
    "execution_tenant_assertion": {"assertion": _SIGNED_TOKEN_RULE},
}


def schema_errors() -> str:
    """Build a SQL expression listing a request's schema errors for its `mode`.

    Error messages mention only schema fields, never a key or value taken from the request.
    """
    required = switch(
        "mode",
        {mode: literal(keys) for mode, keys in REQUIRED_KEYS.items()},
        literal(_COMMON_KEYS),
    )
    optional = switch(
        "mode", {mode: literal(keys) for mode, keys in OPTIONAL_KEYS.items()}, "array()"
    )
    missing_key_errors = f"transform(array_except({required}, map_keys(members)), key -> key || ' is missing')"
    unknown_keys = f"array_except(map_keys(members), {required} || {optional})"
    errors = {
        "request has keys that its mode does not allow": f"size({unknown_keys}) > 0"
    }
    for key, rule in SCALAR_RULES.items():
        value = f"members['{key}']"
        errors[f"{key} must be {rule.expected}"] = (
            f"{value} IS NOT NULL AND {is_not_true(rule.test(value))}"
        )
    nested_errors = (
        _object_errors(key, fields) for key, fields in OBJECT_RULES.items()
    )
    return f"concat({missing_key_errors}, {matching_labels(errors)}, {', '.join(nested_errors)})"


def _object_errors(key: str, fields: Mapping[str, Rule]) -> str:
    # A missing field fails its own rule, so a size check is enough to reject extra keys.
    checks = {
        f"{key} must be an object of exactly {', '.join(fields)}": f"size(fields) = {len(fields)}"
    }
    for field, rule in fields.items():
        checks[f"{key}.{field} must be {rule.expected}"] = rule.test(
            f"fields['{field}']"
        )
    value = f"members['{key}']"
    return f"if({value} IS NULL, array(), {let('fields', object_at(value), failed_checks(checks))})"
