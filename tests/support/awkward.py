"""Generate low-cardinality synthetic tables that exercise every rule with ties, nulls and key collisions."""

import hashlib
import itertools
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tallygate.operators.tickets.history import MAIN_PATH, MANDATORY_ALERTS
from tallygate.providers import TYPED_ACCOUNTS
from tests.support import messages
from tests.support.data import START, at
from tests.support.packages import random_package

PROVIDERS = ("alder", "teak", "oak", "vine", "maple", "elm")
SERVICES = (
    "svc-001",
    "svc-002",
    "SVC-003",
    "svc-0001",
    "svc-01",
    "svc-é01",
    "00120",
    "120",
    "000",
    " svc-004 ",
    " ",
)
OPERATIONS = (*messages.REGISTRY["operations"], "assign_license", "delete_user")
HOT_KEY = 1


def generate_edge_case_tables(seed):
    """Generate all input tables, heavily skewed towards run 1 and ticket 1."""
    generator = _TableGenerator(seed)
    return generator.invoices() | generator.change_control()


class _TableGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.93 else self.choice(alternatives)

    def holed(self, value, required_fields=(), rate=0.03):
        """Return `value` with nulls randomly injected into fields and elements at any depth."""

        def inject_nulls(item):
            return None if self.random() < rate else self.holed(item, rate=rate)

        if isinstance(value, dict):
            return {
                name: item if name in required_fields else inject_nulls(item)
                for name, item in value.items()
            }
        return (
            [inject_nulls(item) for item in value] if isinstance(value, list) else value
        )

    def delivered(self, rows, required_fields, rate=0.03):
        """Inject nulls, duplicate some rows, repeat one row many times and shuffle the result."""
        rows = [self.holed(row, required_fields.split(), rate) for row in rows]
        rows += self.sample(rows, len(rows) // 10) + [self.choice(rows)] * 40
        return self.sample(rows, len(rows))

    def period(self):
        start = date(2024, self.randint(1, 5), self.pick(1, 1, 28))
        return {
            "period_start": start,
            "period_end": start + timedelta(self.mostly(self.pick(0, 27, 90), -1)),
        }

    def invoices(self):
        files = [random_package(self, file_id) for file_id in range(100, 460)]
        for file in files:
            manifest = {
                "account": self.mostly("A", " "),
                "invoice_id": "I",
                "parser_contract": "p",
                **self.period(),
            }
            manifest |= {
                "size_bytes": len(file["content"]),
                "sha256": hashlib.sha256(file["content"]).hexdigest().upper(),
            }
            file["manifest"] = self.mostly(
                self.holed(manifest | {"selection_scope": "single_invoice"}, rate=0.01),
                None,
            )
            file["run_id"] = self.mostly(file["run_id"], 100, 999)
        runs = [self.run(run_id, PROVIDERS[run_id % 6], "") for run_id in range(1, 40)]
        runs += [
            self.run(file["file_id"], file["provider"], file["path"]) for file in files
        ]
        rows = [
            self.source_row(row_id, self.pick(HOT_KEY, *[self.randrange(38)] * 2))
            for row_id in range(1500)
        ]
        billing_records = [
            self.billing_record(candidate_id) for candidate_id in range(420)
        ]
        return {
            "recon_runs": runs,
            "invoice_files": files,
            "invoice_rows": self.delivered(
                rows,
                "row_id run_id provider source_file source_row loaded_at record_family amount_text",
            ),
            "billing_records": self.delivered(
                billing_records, "candidate_id", rate=0.06
            ),
            "match_rules": [
                self.rule(*key)
                for key in itertools.product(PROVIDERS, ("v1", "v2", "v3"), range(4))
            ][:-4],
            "run_events": self.delivered(
                self.run_events(rows), "event_id run_id ts kind", rate=0.01
            ),
        }

    def run(self, run_id, provider, path):
        environment = self.pick("prod", "dev")
        expiry = self.pick(
            "2024-01-01T00:00:00Z",
            "2023-10-01T10:00:00+10:00",
            "2024-01-01T00:00:00",
            "2024-02-30T00:00:00Z",
        )
        receipt = {
            "environment": environment,
            "provider": provider,
            "source_path": path,
            "purpose": "reconciliation",
        }
        requested_period = self.period() if self.random() < 0.2 else {}
        row = {
            "run_id": run_id,
            "provider": self.mostly(provider, "a/b c=é%"),
            "environment": environment,
            "run_mode": self.mostly("reconciliation", "parser_validation", "other"),
            "intake_mode": self.pick("manual_upload", "provider_api"),
            "started_at": datetime(2023, self.pick(9, 10), 1, tzinfo=UTC)
            - timedelta(seconds=self.pick(0, 1)),
        }
        nullable_fields = {
            "requested_start": requested_period.get("period_start"),
            "requested_end": requested_period.get("period_end"),
            "period_override": {
                "reason": self.mostly("old fixture", " "),
                "actor": "pat",
                "expires_at": expiry,
            },
            "receipt": receipt
            | {"move_mode": "move", "can_run": self.mostly(True, False)},
            "persist_core": self.pick(True, True, False, None),
            "persist_resolutions": self.pick(True, True, False, None),
        }
        return row | self.holed(nullable_fields, rate=0.02)

    def source_row(self, row_id, run_id):
        is_malformed = run_id % 10 == 7 and self.random() < 0.1
        families = (
            "rec004",
            "rec005",
            "rec010",
            "rec010",
            "SRVS",
            "detail",
            "detail",
            "header",
            "rec001",
            "note",
        )
        return {
            "row_id": row_id,
            "run_id": run_id,
            "provider": self.mostly(PROVIDERS[run_id % 6], "Alder", "elm"),
            "invoice_id": self.pick("I1", "I2"),
            "invoice_date": date(2024, self.randint(1, 6), 15),
            **{
                account: self.pick("A", "A", "A", "B", "") for account in TYPED_ACCOUNTS
            },
            "source_file": "f",
            "source_row": row_id,
            "record_family": (
                self.pick(None, "Detail", "detail")
                if is_malformed
                else self.choice(families)
            ),
            "service_id": self.pick(SERVICES[0], self.choice(SERVICES)),
            "alternate_id": self.pick(None, None, " ", f" c{self.randrange(9)}"),
            "description": self.pick("Link", "Link", "", ' a,"b"\r\n\n🙂\\ ', "\r"),
            **self.period(),
            "amount_text": (
                self.pick("1e3", None, "1,200.00")
                if is_malformed
                else self.pick("10", "10", " -2.665", "0", "12")
            ),
            "suppress_reason": self.mostly(None, " ", " disputed "),
            "source_fields": [{"name": "n", "value": 'v,"'}] * self.randrange(3),
            "loaded_at": START,
        }

    def billing_record(self, candidate_id):
        return {
            "candidate_id": candidate_id,
            "provider": self.choice(PROVIDERS),
            "account": self.pick("A", "A", "B", "C", ""),
            "service_id": self.pick(
                *SERVICES, "10000", "0", "svc-005", "Svc-001", "svc-004"
            ),
            "alternate_id": self.pick(None, f"c{self.randrange(9)}"),
            "customer_service_id": f"cs{self.randrange(9)}",
            **self.period(),
            "amount": Decimal(self.pick("10", "-3.5", "0")),
        }

    def rule(self, provider, version, index):
        return {
            "rule_id": f"{provider}-{version}-{index}",
            "provider": provider,
            "mapping_version": version,
            "priority": self.randint(1, 3),
            "account_type": self.mostly(TYPED_ACCOUNTS[index], "invoice_id"),
            "identifier_type": self.mostly(
                self.pick("service_id", "service_id", "alternate_id"), "other"
            ),
            "rule_status": self.pick("verified", "verified", "provisional", "other"),
            "allow_shared_candidate": self.pick(True, False),
        }

    def run_events(self, rows):
        events = []
        binding = dict.fromkeys(
            "schema_version environment run_ref mapping_version schema_fingerprint input_hash account".split(),
            "x",
        )
        for run_id in [*range(41), *[HOT_KEY] * 12]:
            for stage in range(
                1, self.pick(6, 8, 13, 13, 13 if run_id == HOT_KEY else 15)
            ):
                status = self.mostly(
                    "completed",
                    "skipped",
                    "skipped",
                    "running",
                    "running",
                    run_id % 4 == 0 and "failed" or None,
                )
                stage_event = {
                    "kind": "stage",
                    "stage_no": self.mostly(stage, 12, 14, 0),
                    "status": status,
                }
                events.append(
                    {
                        "run_id": run_id,
                        "ts": at(stage // 2 * 60 * 24 * self.pick(1, 5)),
                        **stage_event,
                    }
                )
            for kind in (
                "request",
                "request",
                "response",
                "frozen",
                "frozen",
                "stored",
                "stored",
            )[self.mostly(0, 3) :]:
                artifact = {
                    "path": self.mostly("a", "b"),
                    "sha256": self.mostly(self.pick("ab", "AB"), "cd"),
                    "size_bytes": 1,
                }
                events.append(
                    {
                        "run_id": run_id,
                        "kind": self.mostly(kind, "other"),
                        "binding": binding,
                        **artifact,
                    }
                )
        for row in self.choices(rows, k=1500):
            kind = (
                self.pick("evidence", "review")
                if self.random() < 0.99
                else "association"
            )
            events.append(
                {
                    "run_id": self.mostly(row["run_id"], 2),
                    "kind": kind,
                    "row_id": row["row_id"],
                    "candidate_id": self.randrange(500),
                    "case_id": self.mostly(self.pick("k1", "k1 "), " "),
                    "query_no": self.randint(-1, 4),
                    "actor": self.pick("pat", "sam"),
                    "decision": self.pick(
                        "accept", "accept", "dispute", "write_off", "other", None
                    ),
                    "note": self.pick(
                        "seen",
                        *(
                            value
                            for value in messages.EDGE_CASE_VALUES[20:]
                            if isinstance(value, str)
                        ),
                    ),
                }
            )
        return [
            {"event_id": event_id, "ts": at(self.randrange(3))} | event
            for event_id, event in enumerate(events)
        ]

    def change_control(self):
        tickets = [self.ticket(ticket_id) for ticket_id in range(1, 260)]
        event_ids = itertools.count()
        attempt_ticket_ids = [*range(262), *range(200, 262), *[HOT_KEY] * 120]
        events = [
            event
            for ticket_id in attempt_ticket_ids
            for event in self.ticket_life(ticket_id, event_ids)
        ]
        snapshots = [
            messages.snapshot(0),
            messages.snapshot(90),
            messages.snapshot(91, environment="dev", write_gate=None),
        ]
        snapshots.append(
            messages.snapshot(
                92, environment="test", enabled_operations=["enable_user", None]
            )
        )
        for snapshot_id in range(1, 80):
            text = messages.serialize_with_random_format(
                self, messages.mutate_document(self, messages.REGISTRY)
            )
            snapshots.append(
                messages.snapshot(
                    snapshot_id,
                    text,
                    environment="uat",
                    tools=self.pick(["b", "a", "a"], ["c", None], None),
                )
            )
        return {
            "tickets": tickets,
            "ticket_events": self.delivered(
                events, "event_id ticket_id ts kind", rate=0.01
            ),
            "tenant_map": [self.mapping(mapping_id) for mapping_id in range(13)],
            "directory_objects": self.delivered(
                list(self.directory()), "object_id tenant_id object_type", rate=0.06
            ),
            "registry_snapshots": snapshots,
            "envelope_log": self.delivered(
                list(self.log()), "message_id direction logged_at", rate=0.01
            ),
        }

    def mapping(self, mapping_id):
        tenant = f"t{mapping_id % 2}"
        row = {
            "mapping_id": mapping_id,
            "customer_id": f"C{min(mapping_id, 11)}",
            "tenant_id": self.pick(tenant, tenant.upper()),
            "active": True,
            "automation_enabled": True,
            "token_tenant_id": tenant.upper(),
            "organization_id": tenant,
            "allowed_operations": ["disable_user", *self.sample(OPERATIONS, 8), None],
            "approvers": ["pat", None],
        }
        return (
            row
            if mapping_id < 4
            else self.holed(row, ("mapping_id", "customer_id"), rate=0.2)
        )

    def directory(self):
        kinds = {
            "u": ("user", 12),
            "g": ("group", 14),
            "l": ("license", 3),
            "r": ("role", 2),
            "d": ("device", 1),
        }
        for tenant, (prefix, (kind, count)) in itertools.product(
            ("t0", "t1"), kinds.items()
        ):
            for index in range(count):
                assigned_ids = [
                    f"{self.mostly(tenant, 't0')}-{self.choice('ggllrud')}{self.randrange(3)}"
                    for _ in range(2)
                ]
                flags = (
                    "account_enabled",
                    "privileged",
                    "role_assignable",
                    "has_mailbox",
                )
                yield {
                    "object_id": f"{tenant}-{prefix}{index}",
                    "tenant_id": (
                        tenant
                        if kind == "group"
                        else self.mostly(tenant, tenant.upper())
                    ),
                    "object_type": kind,
                    "user_principal_name": f"User{self.mostly(index, 0)}@x",
                    "immutable_create_key": f"key{index // 2}",
                    **{flag: self.pick(True, False) for flag in flags},
                    "assigned": [*assigned_ids, f"{tenant}-g{(index + 1) % 14}"],
                }

    def ticket(self, ticket_id):
        customer = self.mostly(self.randrange(4), *range(4, 14))
        user = self.mostly(self.randrange(12), 99)
        tenant = f"t{customer % 2}"
        operation = self.choice(OPERATIONS[:4] * 2 + OPERATIONS)
        identifiers = {
            "object_id": f"{tenant.upper()}-u{user}",
            "user_principal_name": f"user{user}@X",
        }
        identifier_type = self.mostly(
            self.choice(list(identifiers)), "immutable_create_key", "display_name"
        )
        row = {
            "ticket_id": ticket_id,
            "ticket_table": self.pick("incident", "sc_req_item"),
            "sys_id": "a" * 32,
            "ticket_number": f"INC{ticket_id}",
            "environment": self.mostly("prod", "dev", "uat", "test", "none"),
            "opened_at": START + timedelta(days=self.pick(8, 9, 10, 19, 20, 21)),
        }
        nullable_fields = {
            "status": self.mostly(self.pick("new", "in_progress"), "resolved"),
            "assigned_to": "automation",
            "description": self.pick(str.upper, str.lower)(
                f"Please {operation.replace('_', ' ')}"
            ),
            "formal_approval": self.mostly("approved", "requested"),
            "in_scope": self.mostly(True, False),
            "customer_ids": self.mostly(
                [f"C{customer}"], [f" C{customer}"], ["C0", "C1"], []
            ),
            "operations": [operation, self.pick(f" {operation}", " ")],
            "targets": [
                self.mostly(
                    identifiers.get(identifier_type, f"key{user}"), "*@x", "nobody"
                )
            ],
            "identifier_type": identifier_type,
            "resource_id": f"{self.mostly(tenant, 't0')}-{self.pick('g', 'l')}{self.randrange(2)}",
            "missing_fields": self.mostly([], [None], None),
            "ambiguities": self.mostly([], ["which one"], None),
        }
        if ticket_id == HOT_KEY:
            valid_fields = {
                "environment": "prod",
                "status": "new",
                "formal_approval": "approved",
                "in_scope": True,
            }
            valid_fields |= {
                "customer_ids": ["C0"],
                "operations": ["disable_user"],
                "targets": ["t0-u1"],
            }
            return (
                row
                | valid_fields
                | {"assigned_to": "automation", "identifier_type": "object_id"}
            )
        return row | self.holed(nullable_fields, rate=0.01)

    def ticket_life(self, ticket_id, event_ids):
        """Yield the events for one change attempt, with occasional faults injected at each step."""
        minute = self.pick(0, 0, 60, 9 * 24 * 60)
        approval_id = next(event_ids)
        attempt_id = f"a{self.randrange(2)}"
        binding = {
            "fingerprint": "b",
            "assertion_id": "i",
            "assertion_sha256": "s",
            "issued_at": START,
            "expires_at": at(9),
        }
        facts = [{"name": "on", "value": "true"}, {"name": "id", "value": "7"}]
        kinds = [
            "plan",
            "approval",
            *self.mostly([], ["plan"]),
            "gates",
            "claim",
            "consume",
            *self.mostly([], ["consume"]),
        ]
        kinds += [
            "dispatch",
            self.pick("response", "response", "assertion", "dispatch"),
            *["read"] * self.randrange(6),
        ]
        for kind in kinds[: self.mostly(99, 1, 2, 4)]:
            minute += self.mostly(1, 0, 0, -1)
            yield {
                "event_id": approval_id if kind == "approval" else next(event_ids),
                "ticket_id": ticket_id,
                "ts": at(minute),
                "kind": kind,
                "actor": self.mostly("pat", "Pat"),
                "channel": self.mostly("servicenow", "chat"),
                "fingerprint": self.mostly("f", "g") if kind != "claim" else "f",
                "planned": {
                    "target": "t",
                    "operation": self.pick("o", "p"),
                    "intended_state": "s",
                },
                "gates": self.pick(
                    [True] * 14,
                    [True] * 14 + [False],
                    [self.mostly(True, False) for _ in range(13)],
                ),
                "claim_id": (
                    f"c{approval_id}" if ticket_id % 30 != HOT_KEY else "shared"
                ),
                "attempt_id": attempt_id,
                "expected_version": 4,
                "ref_id": (
                    approval_id if ticket_id != HOT_KEY else self.pick(approval_id, -1)
                ),
                "expires_at": at(minute + self.mostly(5, 0, 1, 99999)),
                "binding": binding,
                "facts": (
                    self.pick(facts[::-1], facts[:1], [])
                    if kind == "read"
                    else self.mostly(facts, [])
                ),
                "match_count": self.mostly(1, 0, 2),
            }
        states = [
            self.mostly(state, "failed", "inconclusive", "other")
            for state in MAIN_PATH
            if self.random() < 0.85
        ]
        for version, state in enumerate(
            [*states[: self.randrange(12)], *self.pick([], ["failed"], ["failed"] * 3)]
        ):
            reason_codes = (*MANDATORY_ALERTS, "DEPENDENCY_UNAVAILABLE", "NOT_M365")
            base_event = {
                "event_id": next(event_ids),
                "ticket_id": ticket_id,
                "ts": at(minute + version // 2),
            }
            yield base_event | {
                "kind": "state",
                "poll_id": f"poll{self.pick(0, self.randrange(200))}",
                "state": state,
                "expected_version": version,
                "reason_code": (
                    self.choice(reason_codes)
                    if state in ("failed", "inconclusive")
                    else None
                ),
            }
            if state == "failed":
                notification = {
                    "event_id": next(event_ids),
                    "kind": "notify",
                    "ref_id": base_event["event_id"],
                }
                yield base_event | notification | {
                    "delivered": self.pick(True, False, None)
                }

    def log(self):
        ids = itertools.count()
        for ticket_id in [*range(260)] * 4:
            request = messages.request(
                self.choice(messages.MODES),
                self.choice(OPERATIONS[:7]),
                request_id=f"req-{self.mostly(next(ids), 0)}",
            )
            if "parameters" in request:
                request["parameters"] |= self.pick(
                    {}, {}, {"plans": ["b", "a"]}, {"plans": []}, {"seats": 2}
                )
            result = messages.result(
                request, status=self.mostly("verified_success", "failed")
            )
            for direction, document, mutation_rate in (
                ("request", request, 0.6),
                (self.mostly("result", "other"), result, 0.2),
            ):
                text = messages.serialize_with_random_format(
                    self,
                    (
                        messages.mutate_document(self, document)
                        if self.random() < mutation_rate
                        else document
                    ),
                )
                logged_at = at(self.randrange(4) * 12 * 60)
                yield messages.message(
                    next(ids), text, direction, ticket_id=ticket_id, logged_at=logged_at
                )
