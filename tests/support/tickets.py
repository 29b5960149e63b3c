"""Synthetic row builders for example-based tests. By default, a ticket resolves to its target user."""

from tests.support.data import START

TENANT_MAPPING = {
    "mapping_id": 1,
    "customer_id": "C",
    "active": True,
    "automation_enabled": True,
} | dict.fromkeys(("tenant_id", "token_tenant_id", "organization_id"), "tenant-1")


def ticket(ticket_id=1, **changes):
    row = {
        "ticket_id": ticket_id,
        "ticket_table": "incident",
        "ticket_number": f"INC{ticket_id}",
        "opened_at": START,
    }
    row |= {
        "status": "new",
        "assigned_to": "automation",
        "in_scope": True,
        "description": "private prose",
    }
    return (
        row
        | {
            "customer_ids": ["C"],
            "operations": ["disable_user"],
            "targets": ["kim"],
            "identifier_type": "object_id",
        }
        | changes
    )


def user(object_id, **changes):
    return {
        "object_id": object_id,
        "tenant_id": "tenant-1",
        "object_type": "user",
    } | changes
