"""Row factories for invoice tests. The default charge, billing record and rule match each other."""

from datetime import date
from decimal import Decimal

from tests.support.data import START, at

JANUARY = {"period_start": date(2024, 1, 1), "period_end": date(2024, 1, 31)}


def run(run_id, **changes):
    row = {
        "run_id": run_id,
        "provider": "teak",
        "environment": "prod",
        "run_mode": "reconciliation",
    }
    return row | {"intake_mode": "manual_upload", "started_at": START} | changes


def charge(row_id, service_id="service-1", **changes):
    row = {
        "row_id": row_id,
        "run_id": 1,
        "provider": "teak",
        "invoice_id": "I",
        "supplier_invoice_account": "A",
    }
    row |= {
        "source_file": "f",
        "source_row": row_id,
        "record_family": "detail",
        "loaded_at": START,
    }
    return (
        row
        | JANUARY
        | {"service_id": service_id, "description": "Link", "amount_text": "10"}
        | changes
    )


def record(candidate_id, service_id="service-1", **changes):
    row = {
        "candidate_id": candidate_id,
        "provider": "teak",
        "account": "A",
        "service_id": service_id,
    }
    return (
        row
        | JANUARY
        | {"customer_service_id": f"cs{candidate_id}", "amount": Decimal(12)}
        | changes
    )


def rule(rule_id="by-service", **changes):
    row = {
        "rule_id": rule_id,
        "provider": "teak",
        "mapping_version": "v2",
        "priority": 1,
        "rule_status": "verified",
    }
    row |= {"account_type": "supplier_invoice_account", "identifier_type": "service_id"}
    return row | {"allow_shared_candidate": False} | changes


def run_event(event_id, kind, **changes):
    return {
        "event_id": event_id,
        "run_id": 1,
        "ts": at(event_id),
        "kind": kind,
    } | changes


CIRCUIT_MATCH_RULE = rule(
    "by-circuit", priority=2, identifier_type="alternate_id", rule_status="provisional"
)
