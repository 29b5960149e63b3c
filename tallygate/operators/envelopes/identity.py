"""Identify requests for the same change and match results to their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.deep_json import with_parsed_json
from tallygate.functions.digests import fingerprint
from tallygate.functions.json import (
    to_multiset_json,
    equals_constant,
    to_json_string,
    members_at,
    string_at,
    strings_at,
    value_at,
)
from tallygate.functions.sql import (
    first_match,
    holds,
    matching_labels,
    let,
    to_named_columns,
)
from tallygate.operators.distributed.joins import materialize_for_joins, skew_join
from tallygate.operators.distributed.ordering import Earlier, with_running_aggregates
from tallygate.session import materialize

LOG_ORDER = ("logged_at", "message_id")

# Fields that identify a plan. Request ids, state versions, display names, assertions and approvals
# are excluded because they can change while the plan stays the same.
PLAN_VALUES = (
    "ticket.table",
    "ticket.sys_id",
    "ticket.number",
    "customer.id",
    "customer.cmdb_record_id",
    "cmdb_tenant_id",
    "target",
    "operation",
    "risk",
)
PLAN_SECTIONS = ("parameters", "intended_state")

# Fields that a result must echo, mapped to their JSON paths in the request.
BOUND_FIELDS = {
    "correlation_id": "correlation_id",
    "cmdb_tenant_id": "cmdb_tenant_id",
    "operation": "operation",
    "operation_schema_version": "operation_schema_version",
    "risk": "risk",
    "attempt_id": "attempt_id",
    "claim_id": "claim_id",
    "ticket_table": "ticket.table",
    "ticket_sys_id": "ticket.sys_id",
    "ticket_number": "ticket.number",
    "ticket_state_version": "ticket.state_version",
    "customer_id": "customer.id",
    "target_resolved_object_id": "target.resolved_object_id",
    "plan_fingerprint": "plan.fingerprint",
    "approval_activity_id": "approval.activity_id",
    "execution_binding_fingerprint": "execution_binding.fingerprint",
}
# Fields that a result echoes as a SHA-256 hash.
HASHED_FIELDS = {
    "target_identifier_hash": "target.identifier",
    "tenant_assertion_hash": "tenant_assertion.assertion",
}


def plan_fingerprint() -> str:
    """Build a SQL expression that fingerprints the plan in a request's `document`, ignoring key order."""
    values = ", ".join(value_at("document", path) for path in PLAN_VALUES)
    sections = (
        f"transform_values({members_at('document', section)}, (name, value) -> {to_multiset_json('value')})"
        for section in PLAN_SECTIONS
    )
    value_refs = (f"texts[{index}]" for index in range(len(PLAN_VALUES)))
    serialized_values = (
        f"transform(array({values}), value -> {to_json_string('value')})"
    )
    return let(
        "texts",
        serialized_values,
        fingerprint("request-plan/1", *value_refs, *sections),
    )


def compute_plan_fingerprints(validated: DataFrame) -> DataFrame:
    """Return each valid request's plan fingerprint and the lowest message id with the same plan."""
    fingerprinted = validated.filter("valid AND mode <> 'verify_only'").selectExpr(
        "message_id", f"{plan_fingerprint()} AS fingerprint"
    )
    plans = materialize(fingerprinted.distinct())
    first_ids = plans.groupBy("fingerprint").agg(
        *to_named_columns(first_message_id="min(message_id)")
    )
    return skew_join(plans, first_ids, "fingerprint").select(
        "message_id", "fingerprint", "first_message_id"
    )


def flag_duplicate_writes(validated: DataFrame) -> DataFrame:
    """Number the valid write requests that share an idempotency key.

    Duplicates are flagged but kept, because a sequence such as disable, enable, disable legitimately repeats a key.
    """
    value = (
        """try_variant_get(document, concat('$["', replace(path, '.', '"]["'), '"]'))"""
    )
    values = f"transform(idempotency_key_fields, path -> coalesce({to_json_string(value)}, 'null'))"
    key = fingerprint("idempotency", "operation", values)
    writes = validated.filter("valid AND mode = 'execute_explicit'").selectExpr(
        *LOG_ORDER, "operation", "duplicate_behavior", f"{key} AS idempotency_key"
    )
    history = with_running_aggregates(
        writes.distinct(),
        ["idempotency_key"],
        LOG_ORDER,
        earlier_writes=Earlier("sum", "1"),
        first_write=Earlier("min", f"struct({', '.join(LOG_ORDER)})"),
    )
    return history.selectExpr(
        "message_id",
        "operation",
        "coalesce(earlier_writes, 0) + 1 AS occurrence",
        "coalesce(first_write.message_id, message_id) AS first_message_id",
        "first_write IS NOT NULL AS duplicate",
        "duplicate_behavior",
    )


def parse_messages(log: DataFrame, with_claims: bool = True) -> DataFrame:
    """Parse each message once, extract its request id, bindings and optionally claims, and deduplicate by message id."""
    hashes = f"transform({strings_at('document', HASHED_FIELDS.values())}, text -> sha2(text, 256))"
    request_bindings = (
        f"concat({strings_at('document', BOUND_FIELDS.values())}, {hashes})"
    )
    result_bindings = strings_at(
        "document", (f"result.{name}" for name in BOUND_FIELDS | HASHED_FIELDS)
    )
    request_id = string_at("document", "request_id")
    result_request_id = string_at("document", "result.request_id")
    claims = f"""struct(
        {string_at("document", "kind")} AS kind,
        {string_at("document", "result.status")} AS status,
        {string_at("document", "result.operation")} AS operation,
        {string_at("document", "result.target_resolved_object_id")} AS target,
        {string_at("document", "result.cmdb_tenant_id")} AS tenant_id,
        {string_at("document", "result.correlation_id")} AS correlation_id,
        {string_at("document", "result.write_attempted")} AS write_attempted,
        {holds(equals_constant("document", "result.verified", "true"))} AS verified,
        transform(map_entries({members_at("document", "result.observed_state")}),
            fact -> struct(fact.key AS name, {to_json_string("fact.value")} AS value)) AS observed_state)"""
    parsed = with_parsed_json(
        log.filter("direction IN ('request', 'result')"), "payload"
    )
    messages = parsed.selectExpr(
        *LOG_ORDER,
        "ticket_id",
        "direction = 'request' AS is_request",
        f"if(is_request, {request_id}, {result_request_id}) AS request_id",
        f"if(is_request, {request_bindings}, {result_bindings}) AS bindings",
        *(
            [f"CASE WHEN NOT is_request THEN {claims} END AS claims"]
            if with_claims
            else []
        ),
    )
    return materialize_for_joins(messages.dropDuplicates(["message_id"]))


def bind_results(messages: DataFrame) -> DataFrame:
    """Join each result to its request, adding the binding `status` and the mismatched fields (`differing`)."""
    mismatched_fields = matching_labels(
        {
            name: f"expected[{index}] IS NOT NULL AND NOT (expected[{index}] <=> bindings[{index}])"
            for index, name in enumerate(BOUND_FIELDS | HASHED_FIELDS)
        }
    )
    status = first_match(
        ("no_request", "expected IS NULL"),
        ("bound", "size(differing) = 0"),
        otherwise="RESULT_BINDING_MISMATCH",
    )
    # Use a sort-merge join: request bindings are so wide that even a short log is too large to broadcast.
    requests = (
        _deduplicate_requests(messages).select("request_id", "expected").hint("merge")
    )
    joined = skew_join(
        messages.filter("NOT is_request"), requests, "request_id", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (expected, bindings)",
        f"{mismatched_fields} AS differing",
        f"{status} AS status",
    )


def build_binding_report(messages: DataFrame) -> DataFrame:
    """Return every result with its binding status, plus the requests that have no matching result."""
    result_request_ids = (
        messages.filter("NOT is_request").select("request_id").distinct()
    )
    unmatched_requests = _deduplicate_requests(messages).join(
        result_request_ids, "request_id", "left_anti"
    )
    results = bind_results(messages).select(
        "message_id", "request_id", "status", "differing"
    )
    return results.union(
        unmatched_requests.selectExpr(
            "message_id", "request_id", "'no_result'", "array()"
        )
    )


def _deduplicate_requests(messages: DataFrame) -> DataFrame:
    """Keep the earliest request for each request id, whether or not it is valid."""
    return (
        messages.filter("is_request AND request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(
            *to_named_columns(earliest=f"min(struct({', '.join(LOG_ORDER)}, bindings))")
        )
        .selectExpr(
            "request_id", "earliest.message_id", "earliest.bindings AS expected"
        )
    )
