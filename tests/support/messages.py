"""A synthetic operation registry with request and result factories. All credentials are fake."""

import copy
import hashlib
import json

from tests.support.data import START, at

GUID = "0a1b2c3d-0000-4000-8000-00000000beef"
SIGNED_ASSERTION = {"assertion": "made-up-signature-" + "x" * 20}
MODES = (
    "planning",
    "execution_binding",
    "execute",
    "execute_explicit",
    "verify_only",
    "verify_explicit",
)

# Request fields echoed in a result, either verbatim (with dots in the name replaced by underscores) or as a hash.
BOUND_PATHS = (
    *(
        "correlation_id",
        "cmdb_tenant_id",
        "operation",
        "operation_schema_version",
        "risk",
        "attempt_id",
        "claim_id",
    ),
    *(
        "ticket.table",
        "ticket.sys_id",
        "ticket.number",
        "ticket.state_version",
        "customer.id",
    ),
    *(
        "target.resolved_object_id",
        "plan.fingerprint",
        "approval.activity_id",
        "execution_binding.fingerprint",
    ),
)
BOUND_FIELDS = {path.replace(".", "_"): path for path in BOUND_PATHS}
HASHED_FIELDS = {
    "target_identifier_hash": "target.identifier",
    "tenant_assertion_hash": "tenant_assertion.assertion",
}

# Values that violate various validation rules, including fake secrets in each recognised format.
EDGE_CASE_VALUES = (
    *(
        None,
        True,
        False,
        0,
        1,
        1.5,
        2.0,
        10**25,
        "",
        "true",
        "1.0",
        [],
        {},
        ["a", 1],
        ["a", None],
        ["a"] * 4,
    ),
    *(
        "x\n",
        "é",
        "a b",
        "x" * 65,
        "x" * 129,
        "x" * 513,
        "🙂" * 32,
        "🙂" * 4096,
        "x" * 4097,
        "x" * 33_000,
    ),
    *(
        "delete_user",
        "Disable-User",
        "execute",
        "high",
        "F" * 64,
        "0" * 32,
        "{" + GUID + "}",
        "urn:uuid:" + GUID.upper(),
    ),
    *(
        "Bearer x",
        "bEARER\tx",
        "Bearerx",
        "see -----begin made up private key-----",
        ".".join(["a" * 20] * 3) + "\n",
    ),
    *(
        {"nested": [{"apiToken": None}]},
        {"Graph-URL": {"a.b": "Bearer x"}},
        [[[["bearer x"]]]],
        {'q"\\': "\\"},
    ),
)


def _schema(required, **properties):
    return {
        "type": "object",
        "additionalProperties": False,
        "required": required,
        "properties": properties,
    }


def _operation(name, lifecycle="existing", status="deferred", **extra_properties):
    return {
        "implemented": True,
        "enabled_by_default": False,
        "generic_execute_production_allowed": False,
        "status": status,
        "future_production_tool": f"m365_graph_{name}",
        "target_type": "user",
        "target_lifecycle": lifecycle,
        "supplied_risk_levels": ["standard"],
        "duplicate_behavior": f"handle_{lifecycle}",
        "idempotency_key_fields": [
            "cmdb_tenant_id",
            "target.resolved_object_id",
            "parameters.seats",
        ],
        "parameter_schema": _schema(
            ["evidence", *extra_properties],
            evidence={"type": "string", "maxLength": 64, "pattern": "^ref-[0-9]+$"},
            plans={"type": "array", "items": {"type": "string"}, "maxItems": 3},
            seats={"type": "integer"},
            tier={"type": "string", "enum": ["basic"]},
            **extra_properties,
        ),
        "intended_state_schema": _schema(
            ["done"], done={"type": "boolean", "const": True}
        ),
    }


REGISTRY = {
    "schema_version": "1.0",
    "future_write_tool_model": "explicit_per_operation_tools",
    "generic_execute_production_allowed": False,
    "operations": {
        **{
            name: _operation(name)
            for name in (
                "assign_group",
                "remove_license",
                "disable_user",
                "enable_user",
            )
        },
        "create_user": _operation("create_user", lifecycle="create"),
        "grant_admin_role": _operation("grant_admin_role", status="blocked"),
        "reset_password": _operation(
            "reset_password", credential_reference={"type": "string"}
        ),
    },
}


def snapshot(snapshot_id, registry=REGISTRY, **changes):
    """Build a `registry_snapshots` row with writes and all operations enabled by default."""
    row = {
        "snapshot_id": snapshot_id,
        "environment": "prod",
        "taken_at": START,
        "write_gate": True,
        "tools": ["a", "b"],
    }
    text = json.dumps(registry) if isinstance(registry, dict) else registry
    return (
        row
        | {"enabled_operations": list(REGISTRY["operations"]), "registry": text}
        | changes
    )


def message(message_id, payload, direction="request", **changes):
    """Build an `envelope_log` row."""
    text = (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )
    return {
        "message_id": message_id,
        "direction": direction,
        "logged_at": at(message_id),
        "payload": text,
    } | changes


def request(mode="planning", operation="disable_user", **changes):
    """Build a well-formed request payload."""
    body = {
        "schema_version": "1.0",
        "operation_schema_version": "1.0",
        "mode": mode,
        "request_id": "req-1",
        "correlation_id": "cor-1",
        "cmdb_tenant_id": GUID,
        "operation": operation,
        "intended_state": {"done": True},
        "tenant_assertion": SIGNED_ASSERTION,
        "ticket": {
            "table": "incident",
            "sys_id": "aB" * 16,
            "number": "INC1",
            "state_version": "v1",
        },
        "customer": {
            "id": "C1",
            "name": "Made Up Ltd",
            "cmdb_record_id": "rec-1",
            "automation_enabled": True,
        },
        "target": {
            "object_type": "user",
            "identifier_type": "user_principal_name",
            "identifier": "kim@made-up.example",
            "resolved_object_id": None if operation == "create_user" else GUID,
        },
    }
    if mode != "verify_only":
        body |= {
            "parameters": {"evidence": "ref-1", "plans": ["a", "b"]},
            "risk": "standard",
        }
    if mode not in ("planning", "verify_only"):
        body |= {"attempt_id": "att-1", "claim": SIGNED_ASSERTION}
        body["plan"] = {
            "work_note_id": "n1",
            "fingerprint": "a" * 64,
            "operation_schema_version": "1.0",
        }
        body["approval"] = {
            "activity_id": "act-1",
            "approver_id": "pat",
            "approval_policy_version": "p1",
        }
        body["approval"] |= {
            "approver_source": "servicenow",
            "approved_at": "",
            "plan_fingerprint": "a" * 64,
        }
    if mode in ("execute", "execute_explicit", "verify_explicit"):
        body["execution_binding"] = {
            "request_id": "req-0",
            "fingerprint": "b" * 64,
        } | SIGNED_ASSERTION
    if mode.startswith("verify"):
        body |= {
            "attempt_id": "att-1",
            "claim_id": "clm-1",
            "state_version": "v2",
            "write_attempted": "yes",
        }
    if mode == "verify_explicit":
        body["execution_tenant_assertion"] = SIGNED_ASSERTION
    return json.loads(json.dumps(body | changes))


def lookup(value, path):
    """Return the value at a dotted path, or None if it is missing."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def result(asked, **changes):
    """Build a verified result payload bound to the well-formed request `asked`."""
    body = {name: lookup(asked, path) for name, path in BOUND_FIELDS.items()}
    body |= {
        name: hashlib.sha256(lookup(asked, path).encode()).hexdigest()
        for name, path in HASHED_FIELDS.items()
    }
    body |= {
        "request_id": asked["request_id"],
        "status": "verified_success",
        "write_attempted": "yes",
    }
    return {
        "kind": "operation_verification",
        "result": body | {"verified": True, "observed_state": {"done": True}} | changes,
    }


def mutate_document(rng, document):
    """Return a copy of `document` with one random field replaced, removed or added."""
    document = copy.deepcopy(document)
    fields, queue = [], [document]
    for parent in queue:
        fields += [(parent, key) for key in parent]
        queue += [value for value in parent.values() if isinstance(value, dict)]
    parent, key = rng.choice(fields)
    if rng.random() < 0.15:
        del parent[key]
    else:
        parent[
            rng.choice([key] * 12 + ["seats", "tier", "parameters", "ſecret", "Mode"])
        ] = rng.choice(EDGE_CASE_VALUES)
    return document


def serialize_with_random_format(rng, document):
    """Serialize `document` to JSON with random formatting, occasionally corrupting the output on purpose."""
    text = json.dumps(
        document,
        sort_keys=rng.random() < 0.5,
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    text = rng.choice(
        [text, text.replace("Token", "T\\u006fken").replace('":', '"\n :')]
    )
    corrupted = [
        None,
        "",
        "7",
        "null",
        "[]",
        text[:-1],
        text + " x",
        text + "]",
        text + ",1",
        text + text,
    ]
    corrupted += [
        text[:-1] + ',"a":NaN}',
        text[:-1] + ',"a":1,"a":1}',
        text[:-1] + ",}",
        '"Bearer x"',
        f" {text}\n",
    ]
    return rng.choice(corrupted) if rng.random() < 0.1 else text
