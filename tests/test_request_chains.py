"""Test the request chain audit against a naive sequential implementation and a worked example."""

from tallygate.operators.envelopes.chains import CHAIN_MODES
from tallygate.operators.envelopes.identity import PLAN_SECTIONS, PLAN_VALUES
from tallygate.plans.envelopes import audit_request_chains
from tests.support import messages
from tests.support import naive_validator as naive
from tests.support.data import Dataset, assert_same_rows, sorted_tuples
from tests.support.messages import lookup
from tests.test_envelopes import read_requests_with_verdicts


def naive_problems(current, previous, confirmed_ids):
    plans = [
        {path: lookup(body, path) for path in (*PLAN_VALUES, *PLAN_SECTIONS)}
        for body in (current, previous)
    ]
    problem_flags = {
        name: name in previous and current[name] != previous[name]
        for name in ("plan", "approval", "claim")
    }
    problem_flags["change"] = (
        len({naive.to_comparison_key(plan, sort_lists=True) for plan in plans}) > 1
    )
    problem_flags["unconfirmed"] = (
        current["mode"] != "verify_explicit"
        and previous["request_id"] not in confirmed_ids
    )
    if current["mode"] == "execute_explicit":
        problem_flags["execution_binding"] = (
            current["execution_binding"]["request_id"] != previous["request_id"]
        )
        problem_flags["tenant_assertion"] = (
            current["tenant_assertion"] != previous["tenant_assertion"]
        )
    if current["mode"] == "verify_explicit":
        problem_flags["execution_binding"] = (
            current["execution_binding"] != previous["execution_binding"]
        )
        problem_flags["tenant_assertion"] = (
            current["execution_tenant_assertion"] != previous["tenant_assertion"]
        )
    return sorted(name for name, applies in problem_flags.items() if applies)


def test_chain_audit_matches_naive_implementation(spark, data):
    confirmed_ids = {
        row["request_id"]
        for row in data.defined("check_result_binding")
        if row["status"] == "bound"
    }
    chain_requests = [
        row
        for row in read_requests_with_verdicts(data)
        if row["code"] == "VALID" and row["body"]["mode"] in CHAIN_MODES
    ]
    latest_requests, expected = {}, {}
    for message_id, body in (
        (row["message_id"], row["body"]) for row in chain_requests
    ):
        step = CHAIN_MODES.index(body["mode"])
        ticket = (body["ticket"]["table"], body["ticket"]["sys_id"])
        latest_requests[step, ticket, body.get("attempt_id")] = message_id, body
        if step:
            attempt = body["attempt_id"] if step > 1 else None
            previous_id, previous = latest_requests.get(
                (step - 1, ticket, attempt), (None, None)
            )
            problems = (
                naive_problems(body, previous, confirmed_ids)
                if previous
                else ["no_predecessor"]
            )
            intact = not problems and (step == 1 or expected[previous_id]["intact"])
            base_fields = {
                "message_id": message_id,
                "mode": body["mode"],
                "previous_message_id": previous_id,
            }
            expected[message_id] = base_fields | {
                "problems": problems,
                "intact": intact,
            }
    assert expected
    assert_same_rows(audit_request_chains(spark, data.dir), list(expected.values()))


def test_claim_mismatch_invalidates_only_the_rest_of_its_chain(spark, tmp_path):
    other_claim = {"claim": {"assertion": "another-made-up-signature-" + "y" * 20}}
    planning = messages.request(request_id="plan")
    binding = messages.request(CHAIN_MODES[1], request_id="req-0")
    requests = [
        planning,
        binding,
        *(messages.request(mode) for mode in CHAIN_MODES[2:]),
    ]
    requests += [messages.request(mode, **other_claim) for mode in CHAIN_MODES[2:]]
    requests.append(messages.request(CHAIN_MODES[2], attempt_id="att-2"))
    log = [messages.message(n, body) for n, body in enumerate(requests)] * 2
    log += [
        messages.message(10 + n, messages.result(body), "result")
        for n, body in enumerate(requests[:2])
    ]
    data = Dataset.write(
        tmp_path, envelope_log=log, registry_snapshots=[messages.snapshot(0)]
    )
    assert sorted_tuples(
        audit_request_chains(spark, data.dir),
        "message_id",
        "previous_message_id",
        "problems",
        "intact",
    ) == [
        (1, 0, [], True),
        (2, 1, [], True),
        (3, 2, [], True),
        (4, 1, ["claim"], False),
        (5, 4, [], False),
        (6, None, ["no_predecessor"], False),
    ]
