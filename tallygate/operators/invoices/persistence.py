"""Determine which rows to persist. Core results and accepted resolutions are controlled by separate policy flags."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallygate.functions.sql import is_not_true, first_match, literal, is_in
from tallygate.operators.distributed.joins import apply_bloom_filter, skew_join
from tallygate.operators.invoices.investigation import last_reviews
from tallygate.operators.invoices.matching import IS_UNRESOLVED


def compute_merge_actions(
    classified: DataFrame,
    target: DataFrame | None,
    mapping_version: str,
    later_versions: Collection[str] = (),
) -> DataFrame:
    """Return the rows to upsert, each marked `inserted`, `updated` or `unchanged` relative to `target`.

    Lines are skipped if this version already stored the same result, or if they are stored under `later_versions`.
    """
    source = classified.selectExpr(
        "row_id",
        "run_id",
        "status",
        "candidate_id",
        f"{literal(mapping_version)} AS mapping_version",
    )
    if target is None:
        return source.selectExpr("*", "'inserted' AS merge_action")
    existing = target.selectExpr(
        "row_id",
        "struct(status, candidate_id) AS earlier",
        "mapping_version AS stored_under",
    )
    action = first_match(
        ("inserted", "earlier IS NULL"),
        ("unchanged", "earlier = struct(status, candidate_id)"),
        otherwise="updated",
    )
    merged = source.join(existing, "row_id", "left").selectExpr(
        "*", f"{action} AS merge_action"
    )
    is_same_version = is_in("stored_under", [mapping_version])
    is_later_version = is_in("stored_under", later_versions)
    return merged.filter(
        is_not_true(
            f"if({is_same_version}, merge_action = 'unchanged', {is_later_version})"
        )
    ).drop("earlier", "stored_under")


def evaluate_resolutions(
    results: DataFrame, events: DataFrame, runs: DataFrame, billing: DataFrame
) -> DataFrame:
    """Mark each unresolved line accepted by its latest review as `applied`, `rejected` or `skipped`.

    A resolution is applied only if the run's policy allows it and the chosen record exists in
    billing under the line's provider.
    """
    accepted_reviews = last_reviews(events).filter("decision = 'accept'")
    reviewed_lines = results.filter(IS_UNRESOLVED).join(
        accepted_reviews, ["run_id", "row_id"]
    )
    records = billing.selectExpr(
        "candidate_id AS chosen_candidate_id", "provider", "true AS is_billed"
    )
    # Reviews reference few billing records, so filter out the rest before the shuffle.
    chosen_ids = events.filter("decision = 'accept'").selectExpr(
        "candidate_id AS chosen_candidate_id"
    )
    records = apply_bloom_filter(records, chosen_ids, chosen_ids.columns).distinct()
    reviewed_lines = skew_join(
        reviewed_lines, runs.select("run_id", "persist_resolutions"), "run_id", "left"
    )
    reviewed_lines = skew_join(
        reviewed_lines, records, ["chosen_candidate_id", "provider"], "left"
    )
    outcome = first_match(
        ("skipped", is_not_true("persist_resolutions")),
        ("rejected", is_not_true("is_billed")),
        otherwise="applied",
    )
    return reviewed_lines.selectExpr(
        "row_id",
        "run_id",
        "review_event_id",
        f"{outcome} AS outcome",
        "status AS previous_status",
        "if(outcome = 'applied', 'resolved', status) AS status",
        "if(outcome = 'applied', chosen_candidate_id, candidate_id) AS candidate_id",
        "provider",
    )
