"""SQL expressions for work notes, built only from codes and resolved identifiers, never from ticket text or payloads."""

from __future__ import annotations

from collections.abc import Mapping

from tallygate.functions.dates import format_utc_timestamp
from tallygate.functions.secrets import is_secret_value
from tallygate.functions.sql import literal, switch

HIGH_RISK_HEADER = "HIGH RISK M365 ACTION - "
REDACTION_PLACEHOLDER = "[withheld]"

# Manual remediation step for each reason code.
NEXT_STEPS = {
    "NOT_SINGLE_OPERATION": "Raise one ticket for each user and change.",
    "MISSING_INFORMATION": "Add the missing details to the ticket.",
    "AMBIGUOUS_INFORMATION": "State exactly which user, change and resource are meant.",
    "RITM_NOT_APPROVED": "Obtain the formal approval of the requested item.",
    "ACTION_NOT_APPROVED": "Have a designated approver approve the current plan.",
    "PLAN_CHANGED": "Have the changed plan approved again.",
    "APPROVAL_ALREADY_CONSUMED": "Obtain a new approval.",
    "TENANT_NOT_FOUND": "Map the customer to its tenant.",
    "TENANT_AMBIGUOUS": "Retire all but one tenant mapping of the customer.",
    "AUTOMATION_NOT_ENABLED": "Make the change by hand, or enable automation for the tenant.",
    "TENANT_MISMATCH": "Check the tenant mapping against the connected tenant.",
    "TARGET_NOT_FOUND": "Correct the user's identifier.",
    "TARGET_AMBIGUOUS": "Name the user by an identifier that is unique in the tenant.",
    "UNSUPPORTED_OPERATION": "Make the change by hand.",
    "CONCURRENCY_CONFLICT": "Check the ticket's history before a new claim is issued.",
}
_MANUAL_CHECK_STEP = "Check the state in the directory. Do not repeat the change."

# Maps each operation to its intended state and user impact.
EFFECTS = {
    "assign_group": (
        "direct_member=true",
        "The user gains all access that the group gives.",
    ),
    "assign_license": (
        "direct_assignment_present=true",
        "The user gains the licensed services and takes up a seat.",
    ),
    "create_user": ("created=true", "A new account exists in the tenant."),
    "disable_user": ("account_enabled=false", "The user can no longer sign in."),
    "enable_user": ("account_enabled=true", "The user can sign in again."),
    "grant_admin_role": (
        "assignment_present=true",
        "The user gains the administrative rights of the role.",
    ),
    "remove_license": (
        "direct_assignment_present=false",
        "The user loses the licensed services and maybe data.",
    ),
    "reset_password": (
        "password_reset_verified=true",
        "The user's current password stops working.",
    ),
}
INTENDED_STATE = switch(
    "operation",
    {operation: literal(state) for operation, (state, _) in EFFECTS.items()},
)
_EXPECTED_EFFECT = switch(
    "operation",
    {operation: literal(effect) for operation, (_, effect) in EFFECTS.items()},
)


def planned_note(
    intended_state: str, fingerprint: str, context: Mapping[str, str]
) -> str:
    """Build the note that presents a plan for approval, flagging high-risk changes in the first line."""
    body = _format_note(
        "Planned directory change. A designated approver must give explicit approval of this exact plan.",
        {
            **context,
            "Customer": "customer_id",
            "Tenant": "tenant_id",
            "Target": "target",
            "Operation": "operation",
            "Intended state": intended_state,
            "Risk": "risk",
            "Expected effect": _EXPECTED_EFFECT,
            "Plan fingerprint": fingerprint,
        },
    )
    header = rf"concat({literal(HIGH_RISK_HEADER)}, upper({sanitize_value('operation')}), '\n')"
    return f"concat(if(risk = 'high', {header}, ''), {body})"


def blocked_note(reason: str, context: Mapping[str, str]) -> str:
    """Build the note for a ticket that was blocked before any change was made."""
    return _format_note(
        "Automation stopped without changing the directory.",
        {
            **context,
            "Reason": reason,
            "write_attempted": "'no'",
            "Next step": next_step(reason),
        },
    )


def success_note(
    operation: str,
    target: str,
    tenant: str,
    observed_state: str,
    verified_at: str,
    context: Mapping[str, str],
) -> str:
    """Build the closing note with the verification evidence."""
    fields = {
        "Operation": operation,
        "Target": target,
        "Tenant": tenant,
        "Observed state": observed_state,
    }
    return _format_note(
        "The change was completed and independently verified.",
        {**context, **fields, "Verified at": format_utc_timestamp(verified_at)},
    )


def failure_note(reason: str, write_attempted: str, context: Mapping[str, str]) -> str:
    """Build the note for an unverified change, including whether a write was attempted."""
    return _format_note(
        "The change could not be confirmed. The ticket remains open.",
        {
            **context,
            "Reason": reason,
            "write_attempted": write_attempted,
            "Next step": next_step(reason),
        },
    )


def next_step(reason_code: str) -> str:
    """Map a reason code to its manual remediation step."""
    return switch(
        reason_code,
        {code: literal(step) for code, step in NEXT_STEPS.items()},
        literal(_MANUAL_CHECK_STEP),
    )


def sanitize_value(value: str) -> str:
    """Format a note value without truncation, redacting secrets and replacing newlines to prevent line injection."""
    return rf"""CASE WHEN {value} IS NULL THEN 'not available' WHEN {is_secret_value(value)} THEN '{REDACTION_PLACEHOLDER}'
        ELSE translate({value}, '\r\n', '  ') END"""


def _format_note(title: str, fields: Mapping[str, str]) -> str:
    labels = literal(list(fields))
    values = ", ".join(fields.values())
    lines = f"zip_with({labels}, array({values}), (label, value) -> concat(label, ': ', {sanitize_value('value')}))"
    return rf"concat_ws('\n', {literal(title)}, {lines})"
