"""Build a fingerprinted plan for each ticket, or block it with a reason code.

Each step preserves all tickets and adds its own columns, including a code that is null on success.
A ticket blocked by one step has null join keys, so it matches nothing in the next step's lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygate.functions.digests import fingerprint
from tallygate.functions.sql import (
    is_not_true,
    first_match,
    literal,
    to_named_columns,
    is_in,
    switch,
)
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.envelopes import registry
from tallygate.operators.envelopes.request_schema import IDENTIFIER_TYPES
from tallygate.operators.tickets.notes import INTENDED_STATE, blocked_note, planned_note
from tallygate.session import materialize

AUTOMATION_ASSIGNEE = "automation"
OPEN_STATUSES = ("new", "in_progress")
OUT_OF_SCOPE = "NOT_M365"
LACKS_FORMAL_APPROVAL = (
    "(ticket_table = 'sc_req_item' AND NOT (formal_approval <=> 'approved'))"
)
HAS_TENANT = "tenant_code IS NULL"
HAS_TARGET = "tenant_code IS NULL AND target_code IS NULL"

# High-risk SQL predicate for each supported operation. A null result blocks the ticket.
HIGH_RISK_CONDITIONS = {
    "assign_group": "resource.role_assignable",
    "assign_license": "false",
    "create_user": "false",
    "disable_user": "true",
    "enable_user": "false",
    "grant_admin_role": "true",
    "remove_license": "resource.has_mailbox",
    "reset_password": "target_user.privileged",
}

_SINGLE_VALUED_FIELDS = {
    "customer_id": "customer_ids",
    "operation": "operations",
    "target": "targets",
}


def filter_open_tickets(
    tickets: DataFrame,
    assignee: str = AUTOMATION_ASSIGNEE,
    statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return the open tickets assigned to `assignee`."""
    return tickets.filter(
        f"assigned_to = {literal(assignee)} AND {is_in('status', statuses)}"
    )


def triage(tickets: DataFrame) -> DataFrame:
    """Add `triage_code` and, for accepted tickets, the single `customer_id`, `operation` and `target`."""
    cleaned_arrays = [
        f"array_except(transform(coalesce({source}, array()), value -> trim(value)), array('', NULL)) AS all_{name}s"
        for name, source in _SINGLE_VALUED_FIELDS.items()
    ]
    array_columns = [f"all_{name}s" for name in _SINGLE_VALUED_FIELDS]
    sizes = ", ".join(f"size({name})" for name in array_columns)
    code = first_match(
        (OUT_OF_SCOPE, "NOT in_scope"),
        ("AMBIGUOUS_INFORMATION", "in_scope IS NULL"),
        (
            "NOT_SINGLE_OPERATION",
            f"greatest({sizes}) > 1 OR contains(get(all_targets, 0), '*')",
        ),
        ("MISSING_INFORMATION", f"least({sizes}) = 0 OR size(missing_fields) > 0"),
        ("AMBIGUOUS_INFORMATION", "size(ambiguities) > 0"),
    )
    return tickets.selectExpr("*", *cleaned_arrays).selectExpr(
        f"* EXCEPT ({', '.join(array_columns)})",
        f"{code} AS triage_code",
        *(
            f"CASE WHEN triage_code IS NULL THEN get(all_{name}s, 0) END AS {name}"
            for name in _SINGLE_VALUED_FIELDS
        ),
    )


def bind_tenant(triaged: DataFrame, tenant_map: DataFrame) -> DataFrame:
    """Add `tenant_code`, plus `tenant_id` and the allow-list if there is exactly one active mapping and it is valid."""
    mapping = "struct(mapping_id, tenant_id, automation_enabled, token_tenant_id, organization_id, allowed_operations)"
    customer_mappings = (
        tenant_map.filter("active")
        .groupBy("customer_id")
        .agg(
            *to_named_columns(
                mappings="count(*)", mapping=f"min_by({mapping}, mapping_id)"
            )
        )
    )
    tenant_ids_match = " AND ".join(
        f"lower(mapping.{field}) = lower(mapping.tenant_id)"
        for field in ("token_tenant_id", "organization_id")
    )
    code = first_match(
        ("TENANT_AMBIGUOUS", "mappings > 1"),
        ("TENANT_NOT_FOUND", "mapping.tenant_id IS NULL"),
        ("AUTOMATION_NOT_ENABLED", is_not_true("mapping.automation_enabled")),
        ("TENANT_MISMATCH", is_not_true(tenant_ids_match)),
    )
    return skew_join(triaged, customer_mappings, "customer_id", "left").selectExpr(
        "* EXCEPT (mappings, mapping)",
        "coalesce(mappings, 0) AS active_mappings",
        f"{code} AS tenant_code",
        f"CASE WHEN {HAS_TENANT} THEN mapping.mapping_id END AS mapping_id",
        f"CASE WHEN {HAS_TENANT} THEN lower(mapping.tenant_id) END AS tenant_id",
        f"CASE WHEN {HAS_TENANT} THEN mapping.allowed_operations END AS allowed_operations",
    )


def find_target(tickets_with_tenant: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each ticket's target in its tenant and add `target_code`, `match_count` and `target_user`.

    For `create_user`, the user must not exist yet. Users are semi-joined to the requested identifiers
    before aggregation, so a small batch of tickets never triggers a groupBy over the whole directory.
    """
    join_keys = ["tenant_id", "identifier_type", "identifier"]
    requests = materialize(
        tickets_with_tenant.drop("description").selectExpr(
            "*", "lower(target) AS identifier"
        )
    )
    identifier_pairs = ", ".join(
        f"'{column}', lower({column})" for column in IDENTIFIER_TYPES
    )
    users = directory.filter("object_type = 'user'").selectExpr(
        "lower(tenant_id) AS tenant_id",
        f"stack({len(IDENTIFIER_TYPES)}, {identifier_pairs}) AS (identifier_type, identifier)",
        "struct(object_id, account_enabled, privileged, assigned) AS target_user",
    )
    matched_users = (
        skew_join(users, requests.select(*join_keys).distinct(), join_keys, "left_semi")
        .distinct()
        .groupBy(*join_keys)
        .agg(*to_named_columns(users="count(*)", target_user="min(target_user)"))
    )
    code = first_match(
        (
            "MISSING_INFORMATION",
            is_not_true(is_in("identifier_type", IDENTIFIER_TYPES)),
        ),
        ("TARGET_AMBIGUOUS", "users > if(operation = 'create_user', 0, 1)"),
        ("TARGET_NOT_FOUND", "users IS NULL AND NOT (operation <=> 'create_user')"),
    )
    return skew_join(requests, matched_users, join_keys, "left").selectExpr(
        "* EXCEPT (identifier, users)",
        "coalesce(users, 0) AS match_count",
        f"{code} AS target_code",
        "CASE WHEN target_code IS NULL THEN target_user.object_id END AS object_id",
    )


def assess_risk(tickets_with_target: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `risk`, or a `risk_code` when it cannot be determined. Risk never defaults to standard."""
    resources = directory.selectExpr(
        "lower(tenant_id) AS tenant_id",
        "object_id AS resource_id",
        "struct(role_assignable, has_mailbox) AS resource",
    ).filter("coalesce(resource.role_assignable, resource.has_mailbox) IS NOT NULL")
    is_high_risk = switch("operation", HIGH_RISK_CONDITIONS)
    code = first_match(
        (
            "UNSUPPORTED_OPERATION",
            is_not_true(is_in("operation", HIGH_RISK_CONDITIONS)),
        ),
        ("AMBIGUOUS_INFORMATION", "risk IS NULL"),
    )
    return skew_join(
        tickets_with_target, resources.distinct(), ["tenant_id", "resource_id"], "left"
    ).selectExpr(
        "* EXCEPT (resource)",
        f"CASE {is_high_risk} WHEN true THEN 'high' WHEN false THEN 'standard' END AS risk",
        f"{code} AS risk_code",
    )


def judge_enablement(tickets_with_tenant: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add `blocked_reason`, which is null if the latest registry, the environment and the tenant all allow the operation."""
    latest_ids = snapshots.groupBy("environment").agg(
        *to_named_columns(snapshot_id="max(snapshot_id)")
    )
    latest_snapshots = materialize(
        registry.validate_snapshots(
            snapshots.join(latest_ids, latest_ids.columns, "left_semi")
        )
    )
    handlers = registry.operations(latest_snapshots).selectExpr(
        "snapshot_id", "operation", f"{registry.IS_READY} AS handler_ready"
    )
    environments = latest_snapshots.selectExpr(
        "environment",
        "snapshot_id",
        f"struct(code = '{registry.VALID}' AS valid, write_gate, enabled_operations) AS setup",
    )
    reason = first_match(
        ("no_registry", is_not_true("setup.valid")),
        ("unsupported_operation", "handler_ready IS NULL"),
        ("handler_not_ready", "NOT handler_ready"),
        ("write_gate_off", is_not_true("setup.write_gate")),
        (
            "operation_not_enabled_in_environment",
            is_not_true("array_contains(setup.enabled_operations, operation)"),
        ),
        (
            "not_allowed_for_tenant",
            is_not_true("array_contains(allowed_operations, operation)"),
        ),
    )
    tickets_with_environment = skew_join(
        tickets_with_tenant, environments, "environment", "left"
    )
    return skew_join(
        tickets_with_environment, handlers, ["snapshot_id", "operation"], "left"
    ).selectExpr("* EXCEPT (setup, handler_ready)", f"{reason} AS blocked_reason")


def assess(
    tickets: DataFrame, tenant_map: DataFrame, directory: DataFrame
) -> DataFrame:
    """Add triage, tenant, target and risk columns to every ticket."""
    return assess_risk(
        find_target(bind_tenant(triage(tickets), tenant_map), directory), directory
    )


def plan(tickets: DataFrame, tenant_map: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per open ticket with its `state` and either a plan or the `reason_code` of the first failed check."""
    assessed = assess(filter_open_tickets(tickets), tenant_map, directory)
    approval_code = first_match(("RITM_NOT_APPROVED", LACKS_FORMAL_APPROVAL))
    fingerprint_columns = (
        "ticket_id",
        "customer_id",
        "tenant_id",
        "target",
        "object_id",
        "operation",
        "resource_id",
        "risk",
    )
    decisions = assessed.selectExpr(
        "*",
        f"coalesce(triage_code, {approval_code}, tenant_code, target_code, risk_code) AS reason_code",
        f"{fingerprint('ticket-plan/1', *fingerprint_columns)} AS plan_fingerprint",
    )
    state = first_match(
        ("awaiting_action_approval", "reason_code IS NULL"),
        ("awaiting_ritm_approval", "reason_code = 'RITM_NOT_APPROVED'"),
        otherwise="failed",
    )
    context = {"Ticket": "ticket_number"}
    planned_note_expr = planned_note(
        INTENDED_STATE,
        "plan_fingerprint",
        context | {"Resource": "coalesce(resource_id, 'none')"},
    )
    blocked_note_expr = blocked_note("reason_code", context | {"Stage": "'planning'"})
    note = f"CASE WHEN reason_code IS NULL THEN {planned_note_expr} WHEN reason_code <> '{OUT_OF_SCOPE}' THEN {blocked_note_expr} END"
    plan_columns = (
        "tenant_id",
        "object_id",
        "operation",
        "risk",
        "plan_fingerprint",
        "resource_id",
        "allowed_operations",
    )
    return decisions.selectExpr(
        "ticket_id",
        "ticket_number",
        "environment",
        f"{state} AS state",
        "reason_code",
        f"{note} AS note",
        *(
            f"CASE WHEN reason_code IS NULL THEN {name} END AS {name}"
            for name in plan_columns
        ),
    )
