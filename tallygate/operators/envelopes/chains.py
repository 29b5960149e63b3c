"""Link the four requests of each change into a chain and check that each is consistent with its predecessor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.json import to_json_string, string_at, value_at
from tallygate.functions.sql import holds, matching_labels, literal, is_in
from tallygate.operators.distributed.joins import materialize_for_joins, skew_join
from tallygate.operators.distributed.ordering import Earlier, with_running_aggregates
from tallygate.operators.envelopes.identity import LOG_ORDER, plan_fingerprint

CHAIN_MODES = ("planning", "execution_binding", "execute_explicit", "verify_explicit")

_PROPAGATED_FIELDS = ("plan", "approval", "claim")
_COMPARED_FIELDS = (
    *_PROPAGATED_FIELDS,
    "execution_binding",
    "tenant_assertion",
    "execution_tenant_assertion",
)
_IS_WRITE = "mode = 'execute_explicit'"
_IS_VERIFICATION = "mode = 'verify_explicit'"
_VIOLATION_CONDITIONS = {
    **{
        name: f"own.{name} <> previous.{name}"
        for name in ("change", *_PROPAGATED_FIELDS)
    },
    "execution_binding": f"""{_IS_WRITE} AND own.bound_request_id <> previous.request_id
        OR {_IS_VERIFICATION} AND own.execution_binding <> previous.execution_binding""",
    "tenant_assertion": f"""{_IS_WRITE} AND own.tenant_assertion <> previous.tenant_assertion
        OR own.execution_tenant_assertion <> previous.tenant_assertion""",
    "unconfirmed": f"NOT {_IS_VERIFICATION} AND is_confirmed IS NULL",
}


def link_requests(validated: DataFrame) -> DataFrame:
    """Return each distinct valid request after planning, with digests of it (`own`) and its predecessor (`previous`).

    The predecessor is the latest earlier request in the preceding mode with the same ticket and, once an attempt
    exists, the same attempt id.
    """
    digests = (
        f"sha2({to_json_string(value_at('document', name))}, 256) AS {name}"
        for name in _COMPARED_FIELDS
    )
    request_struct = f"""struct({", ".join([*LOG_ORDER, *digests])}, {plan_fingerprint()} AS change,
        {string_at("document", "request_id")} AS request_id,
        {string_at("document", "execution_binding.request_id")} AS bound_request_id)"""
    requests = validated.filter(f"valid AND {is_in('mode', CHAIN_MODES)}").selectExpr(
        "mode",
        f"array_position({literal(CHAIN_MODES)}, mode) AS step",
        f"array({string_at('document', 'ticket.table')}, {string_at('document', 'ticket.sys_id')}) AS ticket",
        f"{string_at('document', 'attempt_id')} AS attempt_id",
        f"{request_struct} AS own",
    )
    # Emit each request twice: as the target of the link to its own step, and as the source of the link to the next.
    endpoints = requests.distinct().selectExpr(
        "*", "explode(array(step, step + 1)) AS link"
    )
    endpoints = endpoints.filter(f"link BETWEEN 2 AND {len(CHAIN_MODES)}").selectExpr(
        "*",
        *(f"own.{name}" for name in LOG_ORDER),
        "if(link > 2, attempt_id, '') AS attempt",
    )
    previous = Earlier("max", "CASE WHEN step < link THEN own END")
    linked = with_running_aggregates(
        endpoints, ["ticket", "attempt", "link"], LOG_ORDER, previous=previous
    )
    return linked.filter("step = link").select("message_id", "mode", "own", "previous")


def audit_chains(linked: DataFrame, bound_results: DataFrame) -> DataFrame:
    """Return each linked request's `problems` and whether its chain is `intact` back to planning.

    Field values are never included in the output.
    """
    confirmed = (
        bound_results.filter("status = 'bound'")
        .selectExpr("request_id", "true AS is_confirmed")
        .distinct()
    )
    with_confirmation = skew_join(
        linked.selectExpr("*", "previous.request_id"),
        confirmed.hint("merge"),
        "request_id",
        "left",
    )
    problems = f"if(previous IS NULL, array('no_predecessor'), {matching_labels(_VIOLATION_CONDITIONS)}) AS problems"
    previous_id = "previous.message_id AS previous_message_id"
    audited = materialize_for_joins(
        with_confirmation.selectExpr("message_id", "mode", previous_id, problems)
    )

    valid_links = audited.filter("size(problems) = 0")
    frontier = intact_ids = valid_links.filter(f"mode = '{CHAIN_MODES[1]}'").select(
        "message_id"
    )
    for mode in CHAIN_MODES[2:]:
        next_links = valid_links.filter(f"mode = '{mode}'")
        frontier = skew_join(
            next_links, frontier.toDF("previous_message_id"), "previous_message_id"
        ).select("message_id")
        intact_ids = intact_ids.union(frontier)
    flagged = audited.join(
        intact_ids.selectExpr("message_id", "true AS intact"), "message_id", "left"
    )
    return flagged.selectExpr(*audited.columns, f"{holds('intact')} AS intact")
