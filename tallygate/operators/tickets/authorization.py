"""Validate approvals, claims and pre-write gates. Authorization fails closed when evidence is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.sql import (
    failed_checks,
    is_not_true,
    first_match,
    holds,
    literal,
    to_named_columns,
)
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.distributed.ordering import Earlier, with_running_aggregates
from tallygate.operators.journal import (
    JOURNAL_ORDER,
    get_distinct_events,
    event_struct,
    filter_events,
    first_event,
    last_event,
)
from tallygate.operators.tickets.planning import LACKS_FORMAL_APPROVAL
from tallygate.session import materialize

APPROVAL_CHANNEL = "servicenow"

# Fields that must match between a consume event and the issued claim.
CLAIM_FIELDS = (
    "attempt_id",
    "expected_version",
    "fingerprint",
    "ref_id",
    "binding.assertion_id",
    "binding.assertion_sha256",
    "binding.expires_at",
    "binding.fingerprint",
    "binding.issued_at",
)

# Reason codes for the fourteen checklist gates, in gate order.
GATE_CODES = (
    "NOT_M365",
    "NOT_SINGLE_OPERATION",
    "RITM_NOT_APPROVED",
    "ACTION_NOT_APPROVED",
    "ACTION_NOT_APPROVED",
    "PLAN_CHANGED",
    "APPROVAL_ALREADY_CONSUMED",
    "TENANT_NOT_FOUND",
    "AUTOMATION_NOT_ENABLED",
    "TARGET_NOT_FOUND",
    "UNSUPPORTED_OPERATION",
    "CONCURRENCY_CONFLICT",
    "TENANT_MISMATCH",
    "GENERIC_EXECUTE_NOT_PRODUCTION_PATH",
)
# Gates that are false or missing in the recorded `checklist`, and the reason code of the first of these `failed_gates`.
_FAILED_GATES = f"filter(sequence(1, {len(GATE_CODES)}), gate -> {is_not_true('get(checklist.gates, gate - 1)')})"
_FIRST_GATE_CODE = f"get({literal(GATE_CODES)}, get(failed_gates, 0) - 1)"


def judge_approvals(
    events: DataFrame, tickets: DataFrame, tenant_map: DataFrame
) -> DataFrame:
    """Match each approval to the plan in effect at approval time and assign a `verdict`."""
    ticket_events = get_distinct_events(events, "plan", "approval").selectExpr(
        "ticket_id",
        *JOURNAL_ORDER,
        "kind = 'plan' AS is_plan",
        "actor",
        "channel",
        "fingerprint",
        "planned",
    )
    # Approvals sort before plans on timestamp ties, so an approval matches only strictly earlier plans.
    history = with_running_aggregates(
        ticket_events,
        ["ticket_id"],
        ["ts", "is_plan", "event_id"],
        plan=Earlier("max", event_struct("fingerprint", "planned", where="is_plan")),
    )
    last_changes = (
        history.filter(f"is_plan AND {is_not_true('fingerprint = plan.fingerprint')}")
        .groupBy("ticket_id")
        .agg(*to_named_columns(last_change=last_event()))
    )
    missing_formal_approval = tickets.filter(LACKS_FORMAL_APPROVAL).selectExpr(
        "ticket_id", "true AS lacks_formal_approval"
    )
    approvals = skew_join(
        history.filter("NOT is_plan"), last_changes, "ticket_id", "left"
    )
    approvals = skew_join(approvals, missing_formal_approval, "ticket_id", "left")
    approvals = skew_join(
        approvals,
        _get_designated_approvers(events, tickets, tenant_map),
        ["ticket_id", "actor"],
        "left",
    )
    matches_plan = " AND ".join(
        f"planned.{field} = plan.planned.{field}"
        for field in ("target", "operation", "intended_state")
    )
    verdict = first_match(
        ("wrong_channel", is_not_true(f"channel = '{APPROVAL_CHANNEL}'")),
        ("not_designated", is_not_true("is_designated")),
        ("no_plan", "plan IS NULL"),
        (
            "not_specific",
            is_not_true(f"fingerprint = plan.fingerprint OR ({matches_plan})"),
        ),
        ("formal_missing", "lacks_formal_approval"),
        ("superseded", "last_change > struct(plan.ts, plan.event_id)"),
        otherwise="bound",
    )
    return approvals.selectExpr(
        "event_id",
        "ticket_id",
        "plan.event_id AS plan_event_id",
        f"{verdict} AS verdict",
        "ts",
    )


def validate_claim_uses(events: DataFrame) -> DataFrame:
    """Match each consume event to its claim and list `problems` such as mismatched bindings or an expired lease."""
    comparison_columns = sorted({field.partition(".")[0] for field in CLAIM_FIELDS})
    claim_events = get_distinct_events(events, "claim", "consume").selectExpr(
        "ticket_id",
        "claim_id",
        *JOURNAL_ORDER,
        "kind",
        "expires_at",
        *comparison_columns,
    )
    issued_claim = event_struct(
        "expires_at",
        *comparison_columns,
        where="kind = 'claim' AND claim_id IS NOT NULL",
    )
    history = with_running_aggregates(
        claim_events,
        ["ticket_id", "claim_id"],
        JOURNAL_ORDER,
        claim=Earlier("max", issued_claim),
    )
    checks = {field: f"{field} = claim.{field}" for field in CLAIM_FIELDS} | {
        "lease": "ts < claim.expires_at"
    }
    return history.filter("kind = 'consume'").selectExpr(
        *JOURNAL_ORDER,
        "ticket_id",
        "attempt_id",
        "claim_id",
        "ref_id",
        "claim.event_id AS claim_event_id",
        f"if(claim IS NULL, array('no_claim'), {failed_checks(checks)}) AS problems",
    )


def number_claim_uses(uses: DataFrame) -> DataFrame:
    """Number distinct consume events per approval and per claim, across tickets, and flag replays."""
    for token_type, key in (("approval", "ref_id"), ("claim", "claim_id")):
        running_aggs = {
            "earlier_uses": Earlier("sum", "1"),
            f"first_{token_type}_use": Earlier("min", event_struct()),
        }
        # Events with a null key are unrelated, so each gets its own partition.
        keyed_uses = uses.selectExpr(
            "*", f"CASE WHEN {key} IS NULL THEN event_id END AS own_group"
        )
        uses = with_running_aggregates(
            keyed_uses, [key, "own_group"], JOURNAL_ORDER, **running_aggs
        ).selectExpr(
            "* EXCEPT (own_group, earlier_uses)",
            f"CASE WHEN {key} IS NOT NULL THEN coalesce(earlier_uses, 0) + 1 END AS {token_type}_use",
        )
    return uses.selectExpr(
        "* EXCEPT (first_approval_use, first_claim_use)",
        f"{holds('approval_use > 1 OR claim_use > 1')} AS replay",
        "coalesce(first_approval_use, first_claim_use).event_id AS first_event_id",
    )


def authorize(
    numbered_uses: DataFrame, plans: DataFrame, approvals: DataFrame
) -> DataFrame:
    """Re-evaluate every gate for each claim use; recorded gate results and states are not trusted.

    Expects `numbered_uses` from `validate_claim_uses` and `number_claim_uses`, and `plans` from `judge_enablement`.
    """
    eligible_tickets = plans.selectExpr(
        "ticket_id", "true AS is_eligible", "reason_code AS plan_code", "blocked_reason"
    )
    granted_approvals = approvals.filter(
        "verdict IN ('bound', 'superseded')"
    ).selectExpr(
        "ticket_id", "event_id AS ref_id", f"{event_struct()} AS approval", "verdict"
    )
    enriched_uses = skew_join(
        skew_join(numbered_uses, eligible_tickets, "ticket_id", "left"),
        granted_approvals,
        ["ticket_id", "ref_id"],
        "left",
    )
    gate_code = first_match(
        ("TICKET_NOT_ELIGIBLE", is_not_true("is_eligible")),
        ("ACTION_NOT_APPROVED", is_not_true(f"approval < {event_struct()}")),
        ("PLAN_CHANGED", "verdict = 'superseded'"),
        ("APPROVAL_ALREADY_CONSUMED", "approval_use > 1"),
        ("UNSUPPORTED_OPERATION", "blocked_reason IS NOT NULL"),
        ("CONCURRENCY_CONFLICT", "size(problems) > 0 OR claim_use > 1"),
    )
    reason_code = f"coalesce(plan_code, {gate_code})"
    return enriched_uses.selectExpr(
        "event_id",
        "ticket_id",
        "attempt_id",
        f"{reason_code} IS NULL AS authorized",
        f"{reason_code} AS reason_code",
        "ts",
    )


def authorize_as_of_use(
    numbered_uses: DataFrame,
    approvals: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    windows: DataFrame,
) -> DataFrame:
    """Run a point-in-time version of `authorize`, using the journal and `write_windows` as of each claim use.

    Later plans, current ticket status and current directory state are ignored because they do not apply to past writes.
    The ticket, tenant and target gates come from the latest checklist recorded before the use.
    """
    plans = get_distinct_events(events, "plan").selectExpr(
        "ticket_id", *JOURNAL_ORDER, "fingerprint", "planned.operation"
    )
    plans = with_running_aggregates(
        plans,
        ["ticket_id"],
        JOURNAL_ORDER,
        previous=Earlier("max", event_struct("fingerprint")),
    ).selectExpr(
        "* EXCEPT (fingerprint, previous)",
        f"{is_not_true('fingerprint = previous.fingerprint')} AS is_change",
    )
    checklists = get_distinct_events(events, "gates").selectExpr(
        "ticket_id",
        *JOURNAL_ORDER,
        "gates",
        "true AS is_checklist",
        "false AS is_change",
    )
    context_events = plans.drop("operation").unionByName(
        checklists, allowMissingColumns=True
    )
    timeline = with_running_aggregates(
        context_events.unionByName(numbered_uses, allowMissingColumns=True),
        ["ticket_id"],
        JOURNAL_ORDER,
        last_change=Earlier("max", event_struct(where="is_change")),
        checklist=Earlier("max", event_struct("gates", where="is_checklist")),
    ).selectExpr(
        "*", f"CASE WHEN checklist IS NOT NULL THEN {_FAILED_GATES} END AS failed_gates"
    )
    plan_lookup = plans.selectExpr(
        "event_id AS plan_event_id", "operation", f"{event_struct()} AS approved_plan"
    )
    granted_approvals = skew_join(
        approvals.filter("verdict IN ('bound', 'superseded')"),
        plan_lookup,
        "plan_event_id",
    ).selectExpr(
        "ticket_id",
        "event_id AS ref_id",
        f"{event_struct()} AS approval",
        "operation",
        "approved_plan",
    )
    uses = skew_join(
        timeline.filter("is_change IS NULL"),
        granted_approvals,
        ["ticket_id", "ref_id"],
        "left",
    )
    uses = materialize(
        skew_join(uses, tickets.select("ticket_id", "environment"), "ticket_id", "left")
    )
    uses_in_window = skew_join(uses, windows, ["environment", "operation"]).filter(
        f"ts >= allowed_from AND {is_not_true('ts >= allowed_until')}"
    )
    reason_code = first_match(
        ("ACTION_NOT_APPROVED", is_not_true(f"approval < {event_struct()}")),
        ("PLAN_CHANGED", "last_change > approved_plan"),
        ("APPROVAL_ALREADY_CONSUMED", "approval_use > 1"),
        ("UNSUPPORTED_OPERATION", "was_allowed IS NULL"),
        ("CONCURRENCY_CONFLICT", "size(problems) > 0 OR claim_use > 1"),
    )
    reason_code = f"coalesce({reason_code}, {_FIRST_GATE_CODE})"
    return uses.join(
        uses_in_window.selectExpr("event_id", "true AS was_allowed"), "event_id", "left"
    ).selectExpr(
        "event_id",
        "ticket_id",
        "attempt_id",
        f"{reason_code} IS NULL AS authorized",
        f"{reason_code} AS reason_code",
        "ts",
    )


def find_unauthorized_writes(events: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return writes dispatched without authorization. Each authorized attempt permits one subsequent write."""
    attempt_key = ["ticket_id", "attempt_id"]
    authorizations = decisions.groupBy(*attempt_key).agg(
        *to_named_columns(
            granted=first_event(where="authorized"),
            first_use=first_event("reason_code"),
        )
    )
    dispatches = get_distinct_events(events, "dispatch").select(
        *attempt_key, *JOURNAL_ORDER
    )
    writes = with_running_aggregates(
        dispatches, attempt_key, JOURNAL_ORDER, previous=Earlier("max", event_struct())
    )
    finding = first_match(
        (
            "no_claim_consumed",
            f"first_use IS NULL OR struct(first_use.ts, first_use.event_id) > {event_struct()}",
        ),
        ("not_authorized", is_not_true(f"granted < {event_struct()}")),
        ("repeated_write", "previous > granted"),
    )
    audited_writes = skew_join(writes, authorizations, attempt_key, "left").selectExpr(
        "event_id",
        *attempt_key,
        f"{finding} AS finding",
        "CASE WHEN finding = 'not_authorized' THEN first_use.reason_code END AS reason_code",
    )
    return audited_writes.filter("finding IS NOT NULL")


def audit_recorded_gates(events: DataFrame) -> DataFrame:
    """Evaluate each ticket's latest recorded checklist and flag tickets that dispatched a write despite failed gates."""
    return (
        filter_events(events, "gates", "dispatch")
        .groupBy("ticket_id")
        .agg(
            *to_named_columns(
                checklist=last_event("gates", where="kind = 'gates'"),
                wrote="bool_or(kind = 'dispatch')",
            )
        )
        .selectExpr("*", f"{_FAILED_GATES} AS failed_gates")
        .selectExpr(
            "ticket_id",
            "size(failed_gates) = 0 AS passed",
            "failed_gates",
            f"{_FIRST_GATE_CODE} AS reason_code",
            "wrote AND NOT passed AS wrote_anyway",
        )
    )


def _get_designated_approvers(
    events: DataFrame, tickets: DataFrame, tenant_map: DataFrame
) -> DataFrame:
    """Return `(ticket_id, actor)` for approvals given by a designated approver of one of the ticket's customers."""
    approval_actors = (
        filter_events(events, "approval").select("ticket_id", "actor").distinct()
    )
    candidates = skew_join(
        approval_actors,
        tickets.selectExpr("ticket_id", "explode(customer_ids) AS customer_id"),
        "ticket_id",
    )
    approvers = (
        tenant_map.filter("active")
        .selectExpr("customer_id", "explode(approvers) AS actor")
        .distinct()
    )
    matched_approvers = skew_join(
        candidates, approvers, ["customer_id", "actor"], "left_semi"
    )
    return matched_approvers.selectExpr(
        "ticket_id", "actor", "true AS is_designated"
    ).distinct()
