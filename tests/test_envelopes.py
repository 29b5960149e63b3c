"""Tests for request validation, using a per-message reference implementation and worked examples."""

import json
from collections import defaultdict
from datetime import UTC

import pytest

from tallygate.operators.envelopes import prohibited, registry, validation
from tallygate.operators.envelopes.identity import PLAN_SECTIONS, PLAN_VALUES
from tallygate.plans import envelopes
from tallygate.sinks.tables import OutputFolder
from tallygate.streaming.envelopes import validate_envelopes_stream
from tests.support import naive_validator as naive
from tests.support.data import (
    Dataset,
    assert_same_rows,
    index_by,
    make_df,
    collect_rows,
)
from tests.support.messages import (
    GUID,
    MODES,
    REGISTRY,
    lookup,
    message,
    request,
    snapshot,
)

INVALID_ENVELOPE_CODE = "INVALID_EXECUTION_ENVELOPE"


def read_baseline(data):
    return json.loads(
        min(data.rows("registry_snapshots"), key=lambda row: row["snapshot_id"])[
            "registry"
        ]
    )


def read_messages(data):
    deduplicated = {
        row["message_id"]: row for row in data.rows("envelope_log")
    }.values()
    ordered = sorted(
        deduplicated, key=lambda row: (row["logged_at"], row["message_id"])
    )
    return [row | {"body": naive.read(row["payload"])} for row in ordered]


def read_requests_with_verdicts(data):
    baseline = read_baseline(data)
    requests = [row for row in read_messages(data) if row["direction"] == "request"]
    return [
        row
        | {
            "code": naive.verdict(row["payload"], baseline),
            "definition": naive.definition_for(row["body"], baseline),
        }
        for row in requests
    ]


def validate_payloads(spark, payloads, registries=(REGISTRY,)):
    log = make_df(
        spark,
        "envelope_log",
        *(message(i, payload) for i, payload in enumerate(payloads)),
    )
    snapshots = make_df(
        spark,
        "registry_snapshots",
        *(snapshot(i, content) for i, content in enumerate(registries)),
    )
    validated = validation.validate(log, registry.load_baseline(snapshots))
    return collect_rows(
        validated.select("safe_reason_code", "errors").orderBy("message_id")
    )


def test_verdicts_match_reference(spark, data, out_dir):
    expected = [
        {
            "message_id": row["message_id"],
            "valid": row["code"] == "VALID",
            "safe_reason_code": row["code"],
        }
        for row in read_requests_with_verdicts(data)
    ]
    verdicts = collect_rows(envelopes.validate_envelopes(spark, data.dir, out_dir))
    assert_same_rows(verdicts, expected, ignoring=["errors"])
    assert all(
        row["valid"] == (row["errors"] == []) and None not in row["errors"]
        for row in verdicts
    )
    quarantined = index_by(
        "message_id",
        OutputFolder(spark, out_dir).table("quarantined_requests").read(),
        "errors",
    )
    assert quarantined == {
        row["message_id"]: row["errors"] for row in verdicts if not row["valid"]
    }


def test_streaming_daily_counts_match_reference(spark, data):
    timestamps = defaultdict(list)
    for row in read_requests_with_verdicts(data):
        timestamps[row["logged_at"].astimezone(UTC).date(), row["code"]].append(
            row["logged_at"]
        )
    expected = [
        dict(
            log_date=day,
            safe_reason_code=code,
            requests=len(ts),
            first_logged_at=ts[0],
            last_logged_at=ts[-1],
        )
        for (day, code), ts in timestamps.items()
    ]
    assert_same_rows(validate_envelopes_stream(spark, data.dir), expected)


def test_field_violations_match_reference(spark, data):
    expected = [
        {
            "message_id": row["message_id"],
            "section": section,
            "field": field,
            "rule": rule,
        }
        for row in read_requests_with_verdicts(data)
        if row["definition"]
        for section, field, rule in naive.violations(row["body"], row["definition"])
    ]
    assert_same_rows(envelopes.contract_violations(spark, data.dir), expected)


def test_prohibited_content_matches_reference(spark, data):
    expected = [
        {"message_id": row["message_id"], "path": path, "finding": finding}
        for row in read_messages(data)
        for path, finding in naive.findings(row["body"])
    ]
    assert_same_rows(envelopes.scan_prohibited_content(spark, data.dir), expected)


def test_fingerprints_match_iff_plans_are_equal(spark, data):
    ids_by_plan = defaultdict(list)
    for row in read_requests_with_verdicts(data):
        if row["code"] == "VALID" and row["body"]["mode"] != "verify_only":
            plan = {
                path: lookup(row["body"], path)
                for path in (*PLAN_VALUES, *PLAN_SECTIONS)
            }
            ids_by_plan[naive.to_comparison_key(plan, sort_lists=True)].append(
                row["message_id"]
            )
    rows = collect_rows(envelopes.fingerprint_plans(spark, data.dir))
    assert index_by("message_id", rows, "first_message_id") == {
        i: min(ids) for ids in ids_by_plan.values() for i in ids
    }
    assert len({row["fingerprint"] for row in rows}) == len(ids_by_plan)


def test_duplicate_requests_match_reference(spark, data):
    expected, ids_by_key = [], defaultdict(list)
    for row in read_requests_with_verdicts(data):
        if row["code"] == "VALID" and row["body"]["mode"] == "execute_explicit":
            key_paths = ["operation", *row["definition"]["idempotency_key_fields"]]
            message_ids = ids_by_key[
                naive.to_comparison_key(
                    [lookup(row["body"], path) for path in key_paths]
                )
            ]
            message_ids.append(row["message_id"])
            expected.append(
                {
                    "message_id": message_ids[-1],
                    "operation": row["body"]["operation"],
                    "occurrence": len(message_ids),
                }
                | {
                    "first_message_id": message_ids[0],
                    "duplicate": len(message_ids) > 1,
                }
                | {"duplicate_behavior": row["definition"]["duplicate_behavior"]}
            )
    assert_same_rows(envelopes.flag_duplicate_requests(spark, data.dir), expected)


def test_drift_matches_reference(spark, data):
    def flatten_snapshot(row):
        flags = naive.read(row["registry"])
        flags = flags if isinstance(flags, dict) else {}
        operations = flags.pop("operations", None)
        groups = {
            "flag": flags,
            "operation": operations if isinstance(operations, dict) else {},
        }
        groups["tool"] = {tool: "" for tool in row["tools"] or [] if tool is not None}
        return {
            (kind, name): naive.to_comparison_key(value)
            for kind, group in groups.items()
            for name, value in group.items()
        }

    first_snapshot, *later_snapshots = sorted(
        data.rows("registry_snapshots"), key=lambda row: row["snapshot_id"]
    )
    baseline = flatten_snapshot(first_snapshot)
    expected = []
    for row in later_snapshots:
        current = flatten_snapshot(row)
        for key in {key for key, _ in baseline.items() ^ current.items()}:
            drift = (
                "extra"
                if key not in baseline
                else "changed" if key in current else "missing"
            )
            expected.append(
                dict(
                    snapshot_id=row["snapshot_id"],
                    kind=key[0],
                    name=key[1],
                    environment=row["environment"],
                    drift=drift,
                )
            )
    assert_same_rows(envelopes.registry_drift(spark, data.dir), expected)


def test_drift_compares_numbers_by_value_and_lists_in_order(spark):
    json_arrays = [
        "[128, 0, 1]",
        "[1.28e2, -0.0, 1.00]",
        "[0, 128, 1]",
        '["128", 0, 1]',
        "[128, 0, true]",
    ]
    snapshots = [
        snapshot(i, f'{{"limits": {text}}}') for i, text in enumerate(json_arrays)
    ]
    drift = index_by(
        "snapshot_id",
        registry.drift(make_df(spark, "registry_snapshots", *snapshots)),
        "drift",
    )
    assert drift == dict.fromkeys([2, 3, 4], "changed")


def test_example_requests_return_expected_reason_codes(spark):
    customer = request()["customer"]
    examples = [
        *(
            (
                request(mode),
                "GENERIC_EXECUTE_NOT_PRODUCTION_PATH" if mode == "execute" else "VALID",
            )
            for mode in MODES
        ),
        (request(operation="create_user"), "VALID"),
        (request(cmdb_tenant_id="{" + GUID + "}"), "VALID"),
        (request(parameters={"evidence": "ref-1", "tier": "not listed"}), "VALID"),
        ({"operation": "delete_user"}, "UNSUPPORTED_OPERATION"),
        (request(operation="assign-group"), INVALID_ENVELOPE_CODE),
        (
            request(cmdb_tenant_id="00000000-0000-0000-0000-000000000000"),
            INVALID_ENVELOPE_CODE,
        ),
        (
            request(customer=customer | {"automation_enabled": "true"}),
            INVALID_ENVELOPE_CODE,
        ),
        (request(customer=customer | {"automation_enabled": 1}), INVALID_ENVELOPE_CODE),
        (request(request_id="req-1\n"), INVALID_ENVELOPE_CODE),
        (request() | {"mode": ["planning"]}, INVALID_ENVELOPE_CODE),
        (request("verify_only", parameters=None), INVALID_ENVELOPE_CODE),
        (
            request(
                operation="reset_password",
                parameters={"evidence": "ref-1", "credential_reference": "x"},
            ),
            INVALID_ENVELOPE_CODE,
        ),
        (json.dumps(request()) + "] trailing", INVALID_ENVELOPE_CODE),
        (json.dumps(request()).ljust(32_768), "VALID"),
        (json.dumps(request()).ljust(32_769), INVALID_ENVELOPE_CODE),
    ]
    verdicts = validate_payloads(spark, [payload for payload, _ in examples])
    assert [row["safe_reason_code"] for row in verdicts] == [
        code for _, code in examples
    ]


@pytest.mark.parametrize(
    ("registries", "code"),
    [
        (["{cut", REGISTRY], "DEPENDENCY_UNAVAILABLE"),
        ([], "DEPENDENCY_UNAVAILABLE"),
        ([REGISTRY | {"schema_version": 1.0}], "INVALID_OPERATION_REGISTRY"),
    ],
)
def test_rejects_all_requests_without_valid_baseline(spark, registries, code):
    verdicts = validate_payloads(spark, [request(), "[]", "{cut"], registries)
    assert [row["safe_reason_code"] for row in verdicts] == [
        code,
        code,
        INVALID_ENVELOPE_CODE,
    ]


def test_error_messages_do_not_leak_request_content(spark):
    # Inject a fake secret as both a key and a value, at the top level and in nested objects.
    secret = "Bearer hunter2"
    payload = request(
        risk=secret, ticket={secret: secret}, parameters={secret: 1, "evidence": secret}
    ) | {secret: 1}
    (verdict,) = validate_payloads(spark, [payload])
    assert len(verdict["errors"]) > 4 and not any(
        "hunter2" in error for error in verdict["errors"]
    )


@pytest.mark.parametrize("depth", [900, 30_000])
def test_detects_secrets_in_deeply_nested_json(spark, depth):
    nested = "[" * depth + '{"token":1}' + "]" * depth
    findings = prohibited.locate_findings(
        make_df(spark, "envelope_log", message(1, nested))
    )
    assert index_by("path", findings, "finding") == {
        "$" + "[0]" * depth + ".token": "name"
    }
    deep_request = json.dumps(
        request(risk="DEEP", parameters={"evidence": "DEEP"})
    ).replace('"DEEP"', nested)
    assert (
        validate_payloads(spark, [deep_request])[0]["safe_reason_code"]
        == INVALID_ENVELOPE_CODE
    )


def test_advisories_cover_valid_requests_only(spark, tmp_path):
    plans_registry = json.loads(json.dumps(REGISTRY))
    plans_registry["operations"]["disable_user"]["intended_state_schema"]["properties"][
        "plans"
    ] = {"type": "array"}
    approval = request("execution_binding")["approval"]
    payloads = [
        request(intended_state={"done": True, "plans": ["b", "a"]}),
        request("verify_only", intended_state={"done": True, "plans": []}),
        request(
            "execution_binding",
            approval=approval | {"approved_at": "2024-03-01T10:00:00+10:00"},
        ),
        request(parameters={"evidence": "malformed", "tier": "gold"}),
        request(parameters={"evidence": "ref-1", "tier": "gold"}),
        request(intended_state={"done": True, "plans": ["a"]}),
        request("execution_binding", approval=approval | {"approved_at": "yesterday"}),
    ]
    log = [message(i, payload) for i, payload in enumerate(payloads)] * 2
    data = Dataset.write(
        tmp_path, envelope_log=log, registry_snapshots=[snapshot(1, plans_registry)]
    )
    assert sorted(
        map(tuple, envelopes.request_advisories(spark, data.dir).collect())
    ) == [
        (4, "parameters.tier", "not_a_listed_choice"),
        (5, "intended_state.plans", "contradicts_parameter"),
        (6, "approval.approved_at", "not_a_zoned_time"),
    ]


def test_valid_registries_are_flattened(spark, tmp_path, out_dir):
    data = Dataset.write(
        tmp_path / "data", registry_snapshots=[snapshot(1), snapshot(2, "[]")]
    )
    envelopes.validate_registries(spark, data.dir, out_dir)
    out = OutputFolder(spark, out_dir)
    assert index_by(
        "operation", out.table("operations").read(), "snapshot_id"
    ) == dict.fromkeys(REGISTRY["operations"], 1)
    rules = index_by(
        "field", out.table("field_rules").read().filter("operation = 'disable_user'")
    )
    assert {field for field, rule in rules.items() if rule["required"]} == {
        "evidence",
        "done",
    }
    assert (
        rules["evidence"]["max_length"],
        rules["tier"]["max_length"],
        rules["done"]["const"],
    ) == (64, 512, "true")
