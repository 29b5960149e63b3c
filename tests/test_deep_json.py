"""Test that results do not depend on JSON nesting depth or token length, using synthetic messages and registries."""

import json

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallygate.functions import deep_json
from tallygate.functions.json import to_json_string
from tallygate.operators.envelopes import prohibited
from tallygate.plans import change_control, envelopes
from tallygate.session import materialize
from tallygate.streaming.envelopes import validate_envelopes_stream
from tests.support import messages, naive_validator
from tests.support.data import Dataset, index_by, make_df, sorted_tuples
from tests.support.tickets import ticket

DEPTHS = (5, 1100, 10_000)


def nested(document, depth, inner_json='{"a": 1, "b": 2}'):
    """Serialize `document` to JSON, replacing each "DEEP" with `inner_json` wrapped in `depth` nested arrays."""
    return json.dumps(document).replace(
        '"DEEP"', "[" * depth + inner_json + "]" * depth
    )


@pytest.fixture(scope="module")
def deep(tmp_path_factory):
    log, snapshots = [], [messages.snapshot(0)]
    for depth in DEPTHS:
        request = messages.request("verify_explicit", request_id=f"req-{depth}")
        failed_result = messages.result(
            request, status="failed", verified=False, safe_error="DEEP"
        )
        log += [
            messages.message(
                depth, nested(request | {"intended_state": {"done": "DEEP"}}, depth)
            ),
            messages.message(
                depth + 1, messages.result(request), "result", ticket_id=depth
            ),
            messages.message(
                depth + 2, nested(failed_result, depth), "result", ticket_id=depth
            ),
            messages.message(
                depth + 3, nested({"operation": "delete_user", "x": "DEEP"}, depth)
            ),
            messages.message(
                depth + 4,
                nested(
                    {"operation": "delete_user", "x": "DEEP"}, depth, '{"a": 1, "a": 1}'
                ),
            ),
        ]
        snapshots.append(
            messages.snapshot(
                depth, nested(messages.REGISTRY | {"remark": "DEEP"}, depth)
            )
        )
    tables = {
        "envelope_log": log,
        "registry_snapshots": snapshots,
        "tickets": list(map(ticket, DEPTHS)),
    }
    return Dataset.write(tmp_path_factory.mktemp("deep"), **tables).dir


def test_later_failed_verification_keeps_ticket_open(spark, deep):
    dispositions = index_by(
        "ticket_id", change_control.close_out_tickets(spark, deep), "disposition"
    )
    assert dispositions == dict.fromkeys(DEPTHS, "leave_open")
    assert (
        sorted_tuples(envelopes.check_result_binding(spark, deep), "status")
        == [("bound",)] * 6
    )


def test_long_tokens_do_not_mask_failed_verification(spark, tmp_path):
    values = [
        "7" * 900,
        "7" * 1001,
        f"-0.{'3' * 5000}",
        f"{'1' * 340}.{'2' * 340}e{'0' * 340}",
    ]
    values += [
        json.dumps({"k" * 60_000: 1, "k" * 60_001: 2}),
        json.dumps("s" * 20_000_001),
    ]
    log = []
    for n, value in enumerate(values):
        request = messages.request("verify_explicit", request_id=f"req-{n}")
        failed_result = messages.result(
            request, status="failed", verified=False, safe_error="DEEP"
        )
        log += [
            messages.message(10 * n, request),
            messages.message(
                10 * n + 1, messages.result(request), "result", ticket_id=n
            ),
            messages.message(
                10 * n + 2, nested(failed_result, 0, value), "result", ticket_id=n
            ),
        ]
    data = Dataset.write(
        tmp_path, envelope_log=log, tickets=list(map(ticket, range(len(values))))
    )
    dispositions = index_by(
        "ticket_id", change_control.close_out_tickets(spark, data.dir), "disposition"
    )
    assert dispositions == dict.fromkeys(range(len(values)), "leave_open")
    assert sorted_tuples(envelopes.check_result_binding(spark, data.dir), "status") == [
        ("bound",)
    ] * 2 * len(values)


def test_request_validation_is_independent_of_depth(spark, deep):
    codes = index_by(
        "message_id", envelopes.validate_envelopes(spark, deep), "safe_reason_code"
    )
    assert {(codes[n + 3], codes[n + 4]) for n in DEPTHS} == {
        ("UNSUPPORTED_OPERATION", "INVALID_EXECUTION_ENVELOPE")
    }
    assert sorted_tuples(envelopes.contract_violations(spark, deep)) == [
        (n, "intended_state", "done", "type") for n in DEPTHS
    ]
    streamed_df = validate_envelopes_stream(spark, deep).filter(
        "safe_reason_code = 'UNSUPPORTED_OPERATION'"
    )
    assert streamed_df.selectExpr("sum(requests)").first()[0] == len(DEPTHS)


def test_registry_validation_is_independent_of_depth(spark, deep):
    assert set(
        index_by(
            "snapshot_id", envelopes.validate_registries(spark, deep), "code"
        ).values()
    ) == {"VALID"}
    drift = sorted_tuples(
        envelopes.registry_drift(spark, deep), "snapshot_id", "name", "drift"
    )
    assert drift == [(depth, "remark", "extra") for depth in DEPTHS]


def test_deeply_nested_json_is_compared_by_value(spark, tmp_path):
    variants = ['{"a": 10, "b": 0}', '{"b": -0.0, "a": 1e1}', '{"a": 10, "b": "0"}']
    snapshots = [
        messages.snapshot(n, nested({"remark": "DEEP"}, 2000, inner_json))
        for n, inner_json in enumerate(variants)
    ]
    drift_df = envelopes.registry_drift(
        spark, Dataset.write(tmp_path, registry_snapshots=snapshots).dir
    )
    assert index_by("snapshot_id", drift_df, "drift") == {2: "changed"}


def test_numbers_of_any_length_are_compared_by_value_and_keep_their_type(
    spark, tmp_path
):
    big_integer = "1" + "0" * 60
    numbers = [
        big_integer,
        "1e60",
        f"0.{big_integer}E+61",
        big_integer[:-1] + "1",
        "-1e60",
        "1e999",
    ]
    registry = messages.REGISTRY | {"limit": "DEEP"}
    snapshots = [
        messages.snapshot(n, nested(registry, 0, number))
        for n, number in enumerate(numbers)
    ]
    request = messages.request(parameters={"evidence": "ref-1", "seats": "DEEP"})
    log = [
        messages.message(n, nested(request, 0, number))
        for n, number in enumerate(numbers)
    ]
    data_dir = Dataset.write(
        tmp_path, registry_snapshots=snapshots, envelope_log=log
    ).dir
    assert index_by(
        "snapshot_id", envelopes.registry_drift(spark, data_dir), "drift"
    ) == dict.fromkeys([3, 4, 5], "changed")
    assert index_by(
        "message_id", envelopes.contract_violations(spark, data_dir), "rule"
    ) == dict.fromkeys([1, 2, 4, 5], "type")


def test_closing_notes_redact_secrets_and_include_observed_state_at_any_size(
    spark, tmp_path
):
    # The passwords and the token are fake.
    long_text = "é\n" * 10_000_001
    nested_value = "[" * 250 + '{"a":1,"b":"x"}' + "]" * 250
    expected_by_state = {
        json.dumps({name: "hunter2"}): f"{name}=[withheld]"
        for name in ("password", "k" * 30_000 + "password")
    }
    expected_by_state[nested({"a": "DEEP"}, 250, '{"b": "x", "a": 1}')] = (
        f"a={nested_value}"
    )
    expected_by_state[
        nested({"a": "DEEP", "b": None}, 250, '{"password": "hunter2"}')
    ] = "a=[withheld], b=null"
    expected_by_state[json.dumps({"a": long_text}, ensure_ascii=False)] = (
        f"a={json.dumps(long_text, ensure_ascii=False)}"
    )
    expected_by_state[json.dumps({"a": ["s" * 20_000_001, "Bearer hunter2"]})] = (
        "a=[withheld]"
    )
    log = []
    for n, state in enumerate(expected_by_state):
        request = messages.request("verify_explicit", request_id=f"req-{n}")
        result = nested(messages.result(request, observed_state="DEEP"), 0, state)
        log += [
            messages.message(2 * n, request),
            messages.message(2 * n + 1, result, "result", ticket_id=n),
        ]
    data = Dataset.write(
        tmp_path,
        envelope_log=log,
        tickets=list(map(ticket, range(len(expected_by_state)))),
    )
    notes = index_by(
        "ticket_id", change_control.close_out_tickets(spark, data.dir), "note"
    )
    assert [
        f"Observed state: {expected}\n" in notes[n]
        for n, expected in enumerate(expected_by_state.values())
    ] == [True] * len(expected_by_state)


def test_long_strings_and_keys_do_not_mask_other_findings(spark):
    fillers = ["x" * 5000, "x" * 20_000_001, "\t🙂" * 1_500_000]
    log = [
        messages.message(n, json.dumps({"a": filler, "b": ["Bearer x"]}))
        for n, filler in enumerate(fillers)
    ]
    long_key = '🙂"' * 600_000 + "Token"
    log.append(messages.message(9, json.dumps([0, {long_key: 1}])))
    expected = [
        (n, *finding)
        for n in range(3)
        for finding in (("$.a", "oversized"), ("$.b[0]", "value"))
    ]
    actual = sorted_tuples(
        prohibited.locate_findings(make_df(spark, "envelope_log", *log))
    )
    assert (
        actual[:-1] == expected
        and (actual[-1] == (9, f"$[1].{long_key}", "name")) is True
    )


def test_validation_does_not_truncate_long_keys_or_strings(spark, tmp_path):
    declared_key = "d" * 60_000
    unknown_key = "u" * 30_000
    long_value = "ref-" + "1" * 40_000
    registry = json.loads(json.dumps(messages.REGISTRY))
    schema = registry["operations"]["disable_user"]["parameter_schema"]
    schema["required"] = [declared_key]
    schema["properties"][declared_key] = schema["properties"]["evidence"] | {
        "maxLength": 40_005
    }
    cases = [
        {declared_key: long_value},
        {declared_key: long_value + "x"},
        {declared_key: long_value + "11"},
        {unknown_key: 1},
    ]
    data = Dataset.write(
        tmp_path,
        envelope_log=[
            messages.message(n, messages.request(parameters=params))
            for n, params in enumerate(cases)
        ],
        registry_snapshots=[
            messages.snapshot(0, registry),
            messages.snapshot(1, registry | {unknown_key: 1}),
        ],
    )
    assert sorted_tuples(
        envelopes.contract_violations(spark, data.dir), "message_id", "field", "rule"
    ) == [
        (1, declared_key, "pattern"),
        (2, declared_key, "length"),
        (3, declared_key, "required"),
        (3, unknown_key, "unknown"),
    ]
    assert sorted_tuples(
        envelopes.registry_drift(spark, data.dir), "name", "drift"
    ) == [(unknown_key, "extra")]


TEXTS = (
    st.sampled_from(["", "token", "Bearer x", '"]:{,\\', "outsized:" + "0" * 64])
    | st.text()
)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
)


@settings(
    max_examples=3,
    deadline=None,
    phases=[Phase.generate],
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(values=st.lists(VALUES, min_size=40))
def test_arbitrary_json_round_trips_and_findings_match_reference(spark, values):
    payloads = [
        nested("DEEP", 199, json.dumps(value, indent=1)).ljust(30_000)
        for value in values
    ]
    log_df = make_df(
        spark,
        "envelope_log",
        *(messages.message(n, text) for n, text in enumerate(payloads)),
    )
    serialized_df = deep_json.with_parsed_json(log_df, "payload").selectExpr(
        "message_id", f"{to_json_string('document')} AS text"
    )
    assert [json.loads(text) for _, text in sorted_tuples(serialized_df)] == list(
        map(json.loads, payloads)
    )
    expected = {
        (n, *finding)
        for n, text in enumerate(payloads)
        for finding in naive_validator.findings(json.loads(text))
    }
    assert set(sorted_tuples(prohibited.locate_findings(log_df))) == expected


def test_ordinary_messages_skip_python_udf(spark, monkeypatch):
    def fail_if_called(texts: pa.Array) -> pa.Array:
        raise AssertionError(f"{len(texts)} texts were sent to Python")

    monkeypatch.setattr(deep_json, "_take_apart", fail_if_called)
    log_df = make_df(
        spark,
        "envelope_log",
        messages.message(1, messages.request()),
        messages.message(2, None),
    )
    assert (
        deep_json.with_parsed_json(log_df, "payload")
        .filter("document IS NOT NULL")
        .count()
        == 1
    )


def test_payload_over_variant_size_limit_raises_instead_of_returning_null(spark):
    strings_expr = """repeat('"' || repeat('a', 24000) || '",', 5700 + int(id))"""
    oversized_df = spark.range(1, numPartitions=1).selectExpr(
        f"'[' || {strings_expr} || '0]' AS payload"
    )
    with pytest.raises(
        SparkRuntimeException, match="more short tokens than a variant can hold"
    ):
        deep_json.with_parsed_json(materialize(oversized_df), "payload").selectExpr(
            "document IS NULL"
        ).collect()
