"""Derive pending directory changes, apply changes to a snapshot and resolve each user's effective access."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.sql import (
    first_match,
    holds,
    literal,
    to_named_columns,
    is_in,
    switch,
)
from tallygate.operators.distributed.graphs import shortest_paths
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.distributed.ordering import Earlier, with_running_aggregates
from tallygate.operators.journal import (
    JOURNAL_ORDER,
    event_struct,
    first_event,
    last_event,
)
from tallygate.session import materialize

# Intended state per operation: whether the account is enabled, or whether the resource is assigned to the user.
ACCOUNT_OPERATIONS = {"disable_user": False, "enable_user": True}
ASSIGNMENT_OPERATIONS = {
    "assign_group": True,
    "assign_license": True,
    "grant_admin_role": True,
    "remove_license": False,
}
# Operations whose effect cannot be determined from a snapshot.
UNCONDITIONAL_OPERATIONS = ("create_user", "reset_password")

_IS_ACCOUNT_OPERATION = is_in("operation", ACCOUNT_OPERATIONS)
_IS_RESOURCE_OPERATION = (
    f"({is_in('operation', ASSIGNMENT_OPERATIONS)} AND resource_id IS NOT NULL)"
)
_INTENDED_VALUE = switch(
    "operation",
    {
        name: literal(value)
        for name, value in (ACCOUNT_OPERATIONS | ASSIGNMENT_OPERATIONS).items()
    },
)
_ASSIGNED_RESOURCES = (
    "sort_array(array_distinct(array_compact(coalesce(assigned, array()))))"
)


def get_pending_actions(tickets_with_targets: DataFrame) -> DataFrame:
    """Classify each ticket with a resolved target as `no_op` (already in the intended state), `write` or `unknown`."""
    current_state = f"""CASE WHEN {_IS_ACCOUNT_OPERATION} THEN target_user.account_enabled
        WHEN {_IS_RESOURCE_OPERATION} THEN array_contains(array_compact(target_user.assigned), resource_id) END"""
    action = first_match(
        ("no_op", f"{current_state} = {_INTENDED_VALUE}"),
        (
            "write",
            f"{current_state} IS NOT NULL OR {is_in('operation', UNCONDITIONAL_OPERATIONS)}",
        ),
        otherwise="unknown",
    )
    return tickets_with_targets.selectExpr(
        "ticket_id",
        "operation",
        "object_id",
        f"{action} AS action",
        "tenant_id",
        "resource_id",
    )


def get_authorized_changes(plans: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one change per authorized ticket, with the timestamp and event id of its first authorization."""
    first_authorizations = (
        decisions.filter("authorized")
        .groupBy("ticket_id")
        .agg(*to_named_columns(authorization=first_event()))
    )
    return plans.join(first_authorizations, "ticket_id").selectExpr(
        "ticket_id", "object_id", "operation", "resource_id", "`authorization`.*"
    )


def change_log(changes: DataFrame, directory: DataFrame) -> DataFrame:
    """Replay changes in journal order, recording the affected `setting` and its state before and after each change.

    A change is a `no_op` if the setting is already in the intended state or no setting is affected.
    """
    setting = first_match(
        ("account_enabled", _IS_ACCOUNT_OPERATION), ("assigned", _IS_RESOURCE_OPERATION)
    )
    intended_states = changes.selectExpr(
        "*",
        f"{setting} AS setting",
        "CASE WHEN setting = 'assigned' THEN resource_id END AS assigned_id",
        f"CASE WHEN setting IS NOT NULL THEN {_INTENDED_VALUE} END AS state_after",
    )
    history = with_running_aggregates(
        intended_states,
        ["object_id", "setting", "assigned_id"],
        JOURNAL_ORDER,
        previous=Earlier("max", event_struct("state_after")),
    )
    initial_state = "CASE setting WHEN 'account_enabled' THEN account_enabled ELSE array_contains(assigned, assigned_id) END"
    return skew_join(
        history, _deduplicate_objects(directory), "object_id", "left"
    ).selectExpr(
        *intended_states.columns,
        f"coalesce(previous.state_after, {initial_state}) AS state_before",
        "if(state_before <=> state_after, 'no_op', 'write') AS action",
    )


def apply_change_log(directory: DataFrame, log: DataFrame) -> DataFrame:
    """Apply a change log to the directory snapshot, using the latest change to each setting."""
    final_states = log.groupBy("object_id", "setting", "assigned_id").agg(
        *to_named_columns(
            is_on=f"{last_event('state_after')}.state_after", tickets="count(*)"
        )
    )
    per_object = final_states.groupBy("object_id").agg(
        *to_named_columns(
            set_enabled="max(is_on) FILTER (WHERE setting = 'account_enabled')",
            added="collect_list(assigned_id) FILTER (WHERE is_on)",
            removed="collect_list(assigned_id) FILTER (WHERE NOT is_on)",
            tickets="sum(tickets)",
        )
    )
    merged = (
        _deduplicate_objects(directory)
        .join(per_object, "object_id", "left")
        .selectExpr(
            "*",
            "coalesce(set_enabled, account_enabled) AS now_enabled",
            "coalesce(sort_array(array_except(array_union(assigned, added), removed)), assigned) AS now_assigned",
        )
    )
    return merged.selectExpr(
        *directory.drop(
            "account_enabled", "assigned", "tickets_applied", "changed"
        ).columns,
        "now_enabled AS account_enabled",
        "now_assigned AS assigned",
        "coalesce(tickets, 0) AS tickets_applied",
        "NOT (now_enabled <=> account_enabled AND now_assigned = assigned) AS changed",
    )


def find_reachable_resources(directory: DataFrame) -> DataFrame:
    """Return every group, licence and role assigned to each user, directly or through nested groups.

    The group graph is traversed once, starting from users' direct groups. The larger set of users is joined afterwards.
    """
    resources = directory.filter(
        "object_type IN ('group', 'license', 'role')"
    ).selectExpr(
        "tenant_id", "object_id AS resource_id", "object_type AS resource_type"
    )
    assignments = directory.filter("object_type IN ('user', 'group')").selectExpr(
        "tenant_id",
        "object_id AS holder_id",
        "object_type = 'user' AS is_user",
        "explode(assigned) AS resource_id",
    )
    edges = materialize(
        skew_join(
            assignments.distinct(), resources.distinct(), ["tenant_id", "resource_id"]
        )
    )
    direct_grants = edges.filter("is_user").withColumnRenamed("holder_id", "user_id")
    memberships = direct_grants.filter("resource_type = 'group'").selectExpr(
        "user_id", "tenant_id", "resource_id AS group_id"
    )
    group_grants = edges.filter("NOT is_user").selectExpr(
        "holder_id AS group_id", "resource_id", "resource_type", "1 AS hops"
    )

    group_edges = edges.filter("NOT is_user AND resource_type = 'group'").selectExpr(
        "tenant_id AS scope", "holder_id AS source", "resource_id AS target"
    )
    source_groups = memberships.selectExpr("tenant_id AS scope", "group_id AS source")
    group_paths = shortest_paths(group_edges, source_groups).selectExpr(
        "source", "target AS group_id", "hops AS depth"
    )
    transitive_grants = skew_join(group_paths, group_grants, "group_id").selectExpr(
        "source", "resource_id", "resource_type", "depth + 1"
    )
    effective_group_grants = (
        group_grants.union(transitive_grants)
        .groupBy("group_id", "resource_id", "resource_type")
        .agg(*to_named_columns(hops="min(hops)"))
    )

    grant_key = ("user_id", "resource_id", "tenant_id", "resource_type")
    inherited_grants = skew_join(
        memberships, effective_group_grants, "group_id"
    ).selectExpr(*grant_key, "hops + 1 AS hops")
    all_grants = inherited_grants.union(direct_grants.selectExpr(*grant_key, "1"))
    return all_grants.groupBy(*grant_key).agg(
        *to_named_columns(hops="min(hops)", inherited=holds("max(hops) > 1"))
    )


def _deduplicate_objects(directory: DataFrame) -> DataFrame:
    return directory.dropDuplicates(["object_id"]).selectExpr(
        "* EXCEPT (assigned)", f"{_ASSIGNED_RESOURCES} AS assigned"
    )
