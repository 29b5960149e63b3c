"""Match invoice lines to billing records using versioned retrieval rules.

Lines in a run with the same accounts, identifiers and period match the same billing records. They are grouped into
one *lookup* before the join, and its result is propagated back to them afterwards. Both steps happen within a
task-sized slice of the run, so a service with millions of usage lines costs one probe per slice. In between, a lookup
is represented by its run ID and first row ID, without its text columns. Each rule is a single equi-join key, never an
OR of identifiers.

A status depends only on whether zero, one or multiple records were found. The records of a skewed key are therefore
pre-aggregated to their minimum and maximum before being joined to the runs, and are expanded into pairs only for the
jobs that list them.

Ties are never broken and amounts never decide a match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from tallygate.functions.dates import overlaps
from tallygate.functions.money import TOTAL_TYPE, total
from tallygate.functions.sql import first_match, holds, to_named_columns, switch
from tallygate.operators.distributed.intervals import (
    exclude_overlapping,
    aggregate_overlapping,
    join_overlapping,
    filter_overlapping,
)
from tallygate.operators.distributed.joins import (
    SkewedKeys,
    broadcast_if_small,
    exclude_ids,
    fan_out_join,
    filter_by_ids,
    apply_bloom_filter,
    materialize_for_joins,
    shuffled_unless_small,
    skew_join,
)
from tallygate.operators.distributed.sizing import in_slices
from tallygate.providers import LOOKUP_ACCOUNTS, TYPED_ACCOUNTS
from tallygate.session import run_concurrently, materialize

CURRENT_VERSION = "v2"
IS_UNRESOLVED = "status <> 'auto_matched'"
CANDIDATE_IDS = "coalesce(tied_ids, array_compact(array(candidate_id)))"
LINE_IDENTIFIERS = {
    "service_id": "service_id_normalized",
    "alternate_id": "alternate_id",
}

_LOOKUP_COLUMNS = (
    "run_id",
    "provider",
    *TYPED_ACCOUNTS,
    "service_id_normalized",
    "alternate_id",
    "period_start",
    "period_end",
)
_LOOKUP_ID_COLUMNS = ("run_id", "first_row_id")
_CANDIDATE_KEY = ("run_id", "candidate_id")
_LOOKUP_KEY_EXPR = f"struct({', '.join(_LOOKUP_ID_COLUMNS)}) AS lookup_key"
_SLICE_KEY = ("run_id", "run_slice")
# Including the hash lets the sort skip string comparisons between different lookups.
_LOOKUP_WINDOW = f"OVER (PARTITION BY {', '.join(_SLICE_KEY)}, hash({', '.join(_LOOKUP_COLUMNS)}), {', '.join(_LOOKUP_COLUMNS[1:])})"
_PROBE_KEY = ("provider", "account", "identifier_type", "identifier")
_PERIOD = ("period_start", "period_end")
_PROBE_PERIOD_KEY = (*_PROBE_KEY, *_PERIOD)
_RULE_COLUMNS = ("rule_id", "priority", "rule_status", "allow_shared_candidate")
_UNPIVOT_IDENTIFIERS = "stack(2, 'service_id', service_id, 'alternate_id', alternate_id) AS (identifier_type, identifier)"
_BILLED_PERIOD = ("billed_from", "billed_to")
_PERIODS_OVERLAP = overlaps(*_PERIOD, *_BILLED_PERIOD)
_MIN_MAX_AGGREGATES = {"least": "min(least)", "greatest": "max(greatest)"}
_RECORD_COLUMNS = ("candidate_id", "customer_service_id", "billing_amount")


@dataclass(frozen=True)
class Matches:
    """Billing lookup results for a set of lines. `deliveries` holds the input lines, each with its `run_slice`.

    `hits` has one row per lookup, rule and matched record. Multiple matches on a skewed key are collapsed into one row
    with the minimum record and a `question` struct: the join key and period that retrieve them all. `first_row_id`
    identifies a lookup within its run, and `best_tier` marks its best rule priority. One row per lookup is flagged
    `is_lead`, and its `is_sole` indicates whether that tier matched exactly one record.
    """

    deliveries: DataFrame
    has_repeats: bool
    billing: DataFrame
    hits: DataFrame
    crowded: SkewedKeys

    @cached_property
    def lines(self) -> DataFrame:
        """The deduplicated lines with their `lookup_key`."""
        keyed_lines = self._distinct_lines().selectExpr(
            "*", f"min(row_id) {_LOOKUP_WINDOW} AS first_row_id"
        )
        return keyed_lines.selectExpr(
            "* EXCEPT (first_row_id, run_slice)", _LOOKUP_KEY_EXPR
        )

    @cached_property
    def lookups(self) -> DataFrame:
        """One row per lookup, with its line count and total amount."""
        return (
            self._distinct_lines()
            .groupBy("run_slice", *_LOOKUP_COLUMNS)
            .agg(
                *to_named_columns(
                    first_row_id="min(row_id)",
                    lookup_lines="count(*)",
                    lookup_amount=total("amount"),
                )
            )
            .selectExpr("* EXCEPT (run_slice)", _LOOKUP_KEY_EXPR)
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per lookup, billing record and rule. Only multi-record hits are joined back to billing."""
        output_columns = (
            _LOOKUP_KEY_EXPR,
            *_LOOKUP_ID_COLUMNS,
            *_RULE_COLUMNS,
            "best_tier",
            "is_sole",
            "candidate_id",
            "customer_service_id",
        )
        single_record_hits = self.hits.filter("question IS NULL").selectExpr(
            *output_columns
        )
        if not self.crowded.count:
            return single_record_hits
        multi_record_hits = _get_multi_record_hits(self.hits)
        records = filter_by_ids(
            _unpivot_identifiers(self.billing),
            multi_record_hits.select(*_PROBE_KEY).distinct(),
        ).distinct()
        expanded_hits = join_overlapping(
            materialize(multi_record_hits),
            materialize_for_joins(records),
            *_BILLED_PERIOD,
            _PROBE_KEY,
        )
        return single_record_hits.union(
            materialize(expanded_hits.selectExpr(*output_columns))
        )

    def best_pairs(self) -> DataFrame:
        """Return the pairs in each lookup's best priority tier, according to identifier precedence."""
        return self.pairs.filter("best_tier")

    def tied_pairs(self) -> DataFrame:
        """Return the best-tier pairs of lookups that have multiple records in that tier."""
        return self.best_pairs().filter("NOT is_sole")

    def _distinct_lines(self) -> DataFrame:
        repartitioned = self.deliveries.repartition(*_SLICE_KEY)
        return (
            repartitioned.dropDuplicates(["row_id", *_SLICE_KEY])
            if self.has_repeats
            else repartitioned
        )


def match_lines(
    lines: DataFrame,
    billing: DataFrame,
    rules: DataFrame,
    mapping_version: str = CURRENT_VERSION,
    *,
    has_repeats: bool = True,
) -> Matches:
    """Retrieve the billing records that match each line under each of its provider's rules.

    Duplicate deliveries of a line count once. A `row_id` must identify a single line within its run.
    """
    lines, billing, skewed_keys = run_concurrently(
        lines.sparkSession,
        partial(in_slices, lines, *_SLICE_KEY, _LOOKUP_COLUMNS, ["row_id"]),
        partial(shuffled_unless_small, billing),
        partial(SkewedKeys, _unpivot_identifiers(billing), _PROBE_KEY),
    )
    lookups = (
        lines.repartition(*_SLICE_KEY)
        .groupBy("run_slice", *_LOOKUP_COLUMNS)
        .agg(
            *to_named_columns(
                first_row_id="min(row_id)", has_many_lines="min(row_id) <> max(row_id)"
            )
        )
    )
    active_rules = rules.filter(rules.mapping_version == mapping_version)
    probes = skew_join(
        lookups.filter("period_start <= period_end"), active_rules, "provider"
    ).selectExpr(
        "*",
        f"{switch('account_type', {name: name for name in TYPED_ACCOUNTS})} AS account",
        f"{switch('identifier_type', LINE_IDENTIFIERS)} AS identifier",
    )
    probes = probes.select(
        *_LOOKUP_ID_COLUMNS,
        "run_slice",
        "has_many_lines",
        *_RULE_COLUMNS,
        *_PROBE_PERIOD_KEY,
    )
    hits = (
        _probe_billing_records(probes, _unpivot_identifiers(billing), skewed_keys)
        .repartition(*_LOOKUP_ID_COLUMNS)
        .distinct()
    )
    return Matches(
        lines, has_repeats, billing, materialize(_rank_hits(hits)), skewed_keys
    )


def get_account_date_ranges(lines: DataFrame) -> DataFrame:
    """Return the `(provider, account)` pairs that `lines` can match on, each with a `first_day` and `last_day`.

    The range spans the full period of every run that references the account, as billing-only records are drawn
    from that whole period.
    """
    range_exprs = {"first_day": "min(first_day)", "last_day": "max(last_day)"}
    account_ranges = lines.groupBy("run_id", "provider", *TYPED_ACCOUNTS).agg(
        *to_named_columns(first_day="min(period_start)", last_day="max(period_end)")
    )
    run_range_exprs = (
        f"{expr} OVER (PARTITION BY run_id) AS {name}"
        for name, expr in range_exprs.items()
    )
    accounts = account_ranges.selectExpr(
        "provider", *TYPED_ACCOUNTS, *run_range_exprs
    ).selectExpr(
        "provider",
        f"explode(array({', '.join(TYPED_ACCOUNTS)})) AS account",
        *range_exprs,
    )
    keys = ["provider", "account"]
    return broadcast_if_small(
        accounts.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*to_named_columns(**range_exprs))
    )


def get_candidates(matches: Matches) -> DataFrame:
    """Return one row per line, candidate billing record and matching rule."""
    return fan_out_join(
        matches.lines.select("row_id", "lookup_key"), matches.pairs, ["lookup_key"]
    ).selectExpr(
        "row_id",
        "candidate_id",
        "rule_id",
        "run_id",
        "priority",
        "rule_status",
        "best_tier",
    )


def get_associations(matches: Matches) -> DataFrame:
    """Return each line's rule and candidates, and whether it can be matched without manual review."""
    best_matches = _with_tied_ids(_select_best_matches(matches), matches)
    lookup_results = best_matches.select(
        "lookup_key", "run_slice", "rule.*", "candidate_id", "tied_ids"
    )
    return _join_lookup_results(matches, lookup_results).selectExpr(
        "row_id",
        "run_id",
        "rule_id",
        "rule_status",
        f"{CANDIDATE_IDS} AS candidate_ids",
        f"bigint(array_size({CANDIDATE_IDS})) AS candidate_count",
        f"{holds('candidate_id IS NOT NULL AND NOT unverified')} AS auto_match_authorized",
    )


def compute_cardinality(matches: Matches) -> DataFrame:
    """Compute the match cardinality of each line and best-tier candidate pair within its run.

    A unique candidate is attached to its lines as the lookup result. Only ties need a count and a fan-out join.
    """
    service_count_expr = "bigint(customer_service_id IS NOT NULL) AS line_services"
    best_matches = _select_best_matches(matches).selectExpr(
        "lookup_key",
        "run_slice",
        "lookup_key.first_row_id",
        "candidate_id",
        service_count_expr,
    )
    lines = _join_lookup_results(matches, best_matches).filter(
        "first_row_id IS NOT NULL"
    )
    lines = materialize(
        lines.select("row_id", *_LOOKUP_ID_COLUMNS, "candidate_id", "line_services")
    )
    unique_matches = lines.filter("candidate_id IS NOT NULL").selectExpr(
        "* EXCEPT (first_row_id)", "1L AS line_candidates"
    )
    tied_candidates = (
        matches.tied_pairs()
        .select("lookup_key", "run_id", "candidate_id", "customer_service_id")
        .distinct()
    )
    counts_by_lookup = tied_candidates.groupBy("lookup_key").agg(
        *to_named_columns(
            line_candidates="count(*)",
            line_services="count(DISTINCT customer_service_id)",
        )
    )
    tied_lines = lines.filter("candidate_id IS NULL").selectExpr(
        "row_id", _LOOKUP_KEY_EXPR
    )
    tied_lines = fan_out_join(
        tied_lines,
        materialize(skew_join(tied_candidates, counts_by_lookup, "lookup_key")),
        ["lookup_key"],
    )
    pairs = unique_matches.union(
        materialize(tied_lines.select(*unique_matches.columns))
    )
    counts_by_candidate = pairs.groupBy("run_id", "candidate_id").agg(
        *to_named_columns(candidate_lines="count(*)")
    )
    cardinality = first_match(
        ("one_to_one", "line_candidates = 1 AND candidate_lines = 1"),
        ("one_to_many", "candidate_lines = 1"),
        ("many_to_one", "line_candidates = 1"),
        otherwise="many_to_many",
    )
    return skew_join(pairs, counts_by_candidate, ["run_id", "candidate_id"]).selectExpr(
        "row_id",
        "candidate_id",
        "run_id",
        "line_candidates",
        "line_services",
        "candidate_lines",
        f"{cardinality} AS shape",
        "line_candidates > 1 AS review_only",
    )


def verdicts(matches: Matches) -> DataFrame:
    """Return the status of each lookup with at least one hit, along with its candidate if it is unique."""
    return _verdicts(matches).drop("run_slice")


def classify_lookups(matches: Matches) -> DataFrame:
    """Return the status, line count and total amount of each lookup with at least one hit."""
    lookup_results = _verdicts(matches).select(
        "lookup_key", "run_slice", "lookup_key.first_row_id", "status"
    )
    return (
        _join_lookup_results(matches, lookup_results)
        .filter("status IS NOT NULL")
        .groupBy(*_SLICE_KEY, "first_row_id", "status")
        .agg(*to_named_columns(lookup_lines="count(*)", lookup_amount=total("amount")))
        .drop("run_slice")
    )


def with_match_status(lookups: DataFrame, matches: Matches) -> DataFrame:
    """Add the match result to each lookup, defaulting the status to `zero_match`.

    The join key is unique, so a regular join is enough, and multiple passes reuse one shuffle of the lookups.
    """
    joined = lookups.join(verdicts(matches), "lookup_key", "left")
    return joined.selectExpr(
        "* EXCEPT (status)", "coalesce(status, 'zero_match') AS status"
    )


def classify(matches: Matches, *, with_ties: bool = False) -> DataFrame:
    """Return every line with its match status. The variance against billing is reported but never affects the status.

    `with_ties` adds `tied_ids`, sorted ascending, to lines with multiple candidates.
    """
    return _join_lookup_results(matches, _verdicts(matches, with_ties)).selectExpr(
        "* EXCEPT (run_slice, amount, status)",
        "coalesce(status, 'zero_match') AS status",
        "amount AS supplier_amount",
        f"CAST(amount - billing_amount AS {TOTAL_TYPE}) AS variance",
    )


def find_unbilled_records(matches: Matches) -> DataFrame:
    """Return the billing records within each run's accounts and period that none of its lines retrieved.

    Runs are joined to an account's distinct billed periods rather than to individual records. Accounts with many runs
    use an interval join. Records are shuffled as IDs, and text columns are joined back only for unmatched records.
    """
    account_ranges = matches.deliveries.groupBy(
        "run_id", "provider", *LOOKUP_ACCOUNTS
    ).agg(*to_named_columns(first_day="min(period_start)", last_day="max(period_end)"))
    run_periods = account_ranges.groupBy("run_id").agg(
        *to_named_columns(period_start="min(first_day)", period_end="max(last_day)")
    )
    accounts = account_ranges.selectExpr(
        "run_id", "provider", f"explode(array({', '.join(LOOKUP_ACCOUNTS)})) AS account"
    )
    scopes = materialize(
        skew_join(
            accounts.distinct(),
            run_periods.filter("period_start <= period_end"),
            "run_id",
        )
    )
    skewed_accounts = SkewedKeys(scopes, ["provider", "account"])
    records = _filter_billable(matches.billing).selectExpr(
        "*", "struct(billed_from, billed_to) AS billed"
    )
    billed_periods = (
        records.select(*skewed_accounts.keys, "billed")
        .distinct()
        .select("*", "billed.*")
    )
    overlapping_periods = _join_billed_periods(
        scopes, billed_periods, skewed_accounts
    ).select("run_id", *skewed_accounts.keys, "billed")
    # The hash prevents one version of a record from joining to runs where only another version is in scope.
    scope_expr = "hash(provider, account, billed) AS scope"
    record_key_expr = "struct(candidate_id, scope) AS record"
    expected = skewed_accounts.join(
        records.select(*skewed_accounts.keys, "billed", "candidate_id"),
        overlapping_periods,
        "billed",
    ).selectExpr(*_CANDIDATE_KEY, scope_expr)
    unmatched = (
        exclude_ids(expected, matches.hits.select(*_CANDIDATE_KEY).distinct())
        .distinct()
        .selectExpr("run_id", record_key_expr)
    )
    unmatched = materialize_for_joins(unmatched)
    record_details = records.selectExpr("*", scope_expr).selectExpr(
        "* EXCEPT (billed, scope)", record_key_expr
    )
    unbilled = skew_join(
        unmatched,
        apply_bloom_filter(record_details, unmatched, ["record"]).distinct(),
        "record",
    ).drop("record")
    for name in LINE_IDENTIFIERS if matches.crowded.count else ():
        multi_record_hits = (
            _get_multi_record_hits(matches.hits)
            .filter(f"identifier_type = '{name}'")
            .withColumnRenamed("identifier", name)
        )
        unbilled = exclude_overlapping(
            unbilled,
            *_BILLED_PERIOD,
            multi_record_hits,
            ["run_id", "provider", "account", name],
        )
    return unbilled


def _join_billed_periods(
    periods: DataFrame, billed_periods: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Join `periods` to the `billed_periods` that have the same key and overlap by at least one day.

    Non-skewed keys have few rows on one side, so they are joined and then filtered. Skewed keys use an interval join
    that produces only overlapping pairs.
    """
    pairs = skew_join(
        periods, skewed_keys.outside(billed_periods), skewed_keys.keys
    ).filter(_PERIODS_OVERLAP)
    if not skewed_keys.count:
        return pairs
    periods, billed_periods = (
        materialize(skewed_keys.among(side)) for side in (periods, billed_periods)
    )
    return pairs.unionByName(
        join_overlapping(periods, billed_periods, *_BILLED_PERIOD, skewed_keys.keys)
    )


def _probe_billing_records(
    probes: DataFrame, records: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Join probes to their matching billing records, producing a bounded number of rows per probe.

    Non-skewed keys produce one row per record. Skewed keys are pre-aggregated once per distinct line period,
    regardless of how many runs probe them, without joining to each billed period.
    """
    probe_columns = probes.drop(*_PROBE_PERIOD_KEY).columns
    probe_key_expr = f"struct({', '.join(_PROBE_PERIOD_KEY)})"
    # A lookup has one probe per rule and most probe keys are not in billing, so filter them out before the shuffle.
    filtered_probes = apply_bloom_filter(probes, records, _PROBE_KEY)
    pairs = skew_join(filtered_probes, skewed_keys.outside(records), _PROBE_KEY).filter(
        _PERIODS_OVERLAP
    )
    hits = pairs.selectExpr(
        *probe_columns,
        *_RECORD_COLUMNS,
        f"if(false, {probe_key_expr}, NULL) AS question",
    )
    if not skewed_keys.count:
        return hits
    candidate_bounds = (
        skewed_keys.among(records)
        .groupBy(*_PROBE_KEY, *_BILLED_PERIOD)
        .agg(
            *to_named_columns(
                least=f"min(struct({', '.join(_RECORD_COLUMNS)}))",
                greatest="max(candidate_id)",
            )
        )
    )
    probes = materialize(skewed_keys.among(probes))
    skewed_hits = skew_join(
        probes,
        aggregate_overlapping(
            probes, candidate_bounds, *_BILLED_PERIOD, _PROBE_KEY, **_MIN_MAX_AGGREGATES
        ),
        _PROBE_PERIOD_KEY,
    )
    return hits.union(
        skewed_hits.selectExpr(
            *probe_columns,
            "least.*",
            f"if(least.candidate_id < greatest, {probe_key_expr}, NULL)",
        )
    )


def _rank_hits(hits: DataFrame) -> DataFrame:
    """Add the ranking flags for `Matches.hits`. `is_lead` marks one best-tier hit, preferring verified rules."""
    window_spec = "PARTITION BY first_row_id, run_id ORDER BY priority NULLS LAST"
    rule_order = (
        "rule_status <> 'verified', rule_id, rule_status, allow_shared_candidate"
    )
    cumulative_window = f"OVER ({window_spec})"
    return hits.selectExpr(
        "*", f"row_number() OVER ({window_spec}, {rule_order}) = 1 AS is_lead"
    ).selectExpr(
        "*",
        f"priority = min(priority) {cumulative_window} AS best_tier",
        f"min(candidate_id) {cumulative_window} = max(candidate_id) {cumulative_window} AND count(question) {cumulative_window} = 0 AS is_sole",
    )


def _get_multi_record_hits(hits: DataFrame) -> DataFrame:
    """Return the hits that represent multiple records of a skewed key, with the key and period to retrieve them."""
    return hits.filter("question IS NOT NULL").select(
        *_LOOKUP_ID_COLUMNS, *_RULE_COLUMNS, "best_tier", "is_sole", "question.*"
    )


def _verdicts(matches: Matches, with_ties: bool = False) -> DataFrame:
    status = first_match(
        ("multi_match", "candidate_id IS NULL"),
        (
            "conflicting",
            "customer_service_id IS NULL OR (is_shared AND NOT rule.allow_shared_candidate)",
        ),
        ("provisional", "rule.unverified"),
        otherwise="auto_matched",
    )
    # Check for shared candidates only where the rule forbids them, to avoid shuffling the other lookups.
    best_matches = _select_best_matches(matches)
    is_exclusive = holds("candidate_id IS NOT NULL AND NOT rule.allow_shared_candidate")
    exclusive_matches = skew_join(
        best_matches.filter(is_exclusive),
        _find_shared_records(matches),
        _CANDIDATE_KEY,
        "left",
    )
    other_matches = best_matches.filter(f"NOT {is_exclusive}")
    combined = exclusive_matches.unionByName(
        _with_tied_ids(other_matches, matches) if with_ties else other_matches,
        allowMissingColumns=True,
    )
    output_columns = (*_RECORD_COLUMNS, "tied_ids") if with_ties else _RECORD_COLUMNS
    return combined.selectExpr(
        "lookup_key",
        "run_slice",
        f"{status} AS status",
        "rule.rule_id",
        *output_columns,
    )


def _with_tied_ids(best_matches: DataFrame, matches: Matches) -> DataFrame:
    """Add `tied_ids`, sorted ascending, to lookups without a unique candidate. Other lookups are not shuffled."""
    tied_ids = (
        matches.tied_pairs()
        .groupBy("lookup_key")
        .agg(*to_named_columns(tied_ids="sort_array(collect_set(candidate_id))"))
    )
    tied_lookups = best_matches.filter("candidate_id IS NULL").join(
        tied_ids, "lookup_key", "left"
    )
    return tied_lookups.unionByName(
        best_matches.filter("candidate_id IS NOT NULL"), allowMissingColumns=True
    )


def _join_lookup_results(matches: Matches, lookup_results: DataFrame) -> DataFrame:
    """Deduplicate the lines and attach their `lookup_results` columns, shuffling the lines only once.

    Each result is sorted directly before its lookup's first line and any duplicates of it, then propagated from that
    line to the rest of the lookup. Result columns are kept separate so that Spark can prune the unused ones.
    """
    line_columns = matches.deliveries.columns
    result_columns = lookup_results.drop("lookup_key", "run_slice").columns
    key_exprs = ("lookup_key.run_id", "run_slice", "lookup_key.first_row_id AS row_id")
    keyed_results = lookup_results.selectExpr(
        *key_exprs, "false AS is_line", *result_columns
    )
    combined = matches.deliveries.selectExpr("*", "true AS is_line").unionByName(
        keyed_results, allowMissingColumns=True
    )
    line_window = (
        f"OVER (PARTITION BY row_id, {', '.join(_SLICE_KEY)} ORDER BY is_line)"
    )
    lag_exprs = (f"lag({name}) {line_window} AS {name}" for name in result_columns)
    lines = (
        combined.repartition(*_SLICE_KEY)
        .selectExpr(
            *line_columns,
            "is_line",
            *lag_exprs,
            f"lag(is_line, 1, false) {line_window} AS is_repeat",
        )
        .filter("is_line AND NOT is_repeat" if matches.has_repeats else "is_line")
    )
    return lines.selectExpr(
        *line_columns,
        *(f"first({name}, true) {_LOOKUP_WINDOW} AS {name}" for name in result_columns),
    )


def _find_shared_records(matches: Matches) -> DataFrame:
    """Find the records that are in the best tier of more than one line within a run.

    The result is only guaranteed to be complete for records that a line must match exclusively.
    """
    best_hits = matches.hits.filter("best_tier")
    skewed_keys = matches.crowded
    exclusive_hits = best_hits.filter(
        "is_lead AND is_sole AND NOT allow_shared_candidate"
    ).select(*_LOOKUP_ID_COLUMNS, "candidate_id")
    candidate_hits = best_hits.filter("question IS NULL").select(
        *_LOOKUP_ID_COLUMNS, "candidate_id", "has_many_lines"
    )
    candidate_hits = apply_bloom_filter(candidate_hits, exclusive_hits, _CANDIDATE_KEY)
    if skewed_keys.count:
        skewed_records = skewed_keys.among(
            _unpivot_identifiers(matches.billing)
        ).select("candidate_id", *_PROBE_KEY, *_BILLED_PERIOD)
        skewed_exclusive_hits = skew_join(
            exclusive_hits, skewed_records.distinct().hint("merge"), "candidate_id"
        )
        conflicting_hits = filter_overlapping(
            skewed_exclusive_hits,
            *_BILLED_PERIOD,
            _get_multi_record_hits(best_hits),
            ["run_id", *_PROBE_KEY],
        )
        candidate_hits = candidate_hits.union(
            conflicting_hits.selectExpr(*_LOOKUP_ID_COLUMNS, "candidate_id", "true")
        )
    return (
        candidate_hits.groupBy("run_id", "candidate_id")
        .agg(
            *to_named_columns(
                is_shared="bool_or(has_many_lines) OR min(first_row_id) <> max(first_row_id)"
            )
        )
        .filter("is_shared")
    )


def _unpivot_identifiers(billing: DataFrame) -> DataFrame:
    """Unpivot billable records to one row per non-null identifier."""
    unpivoted = _filter_billable(billing).selectExpr(
        "provider", "account", _UNPIVOT_IDENTIFIERS, *_BILLED_PERIOD, *_RECORD_COLUMNS
    )
    return unpivoted.filter("identifier IS NOT NULL")


def _filter_billable(billing: DataFrame) -> DataFrame:
    """Return the billing records that have a valid period."""
    return billing.filter(
        "period_start <= coalesce(period_end, period_start)"
    ).selectExpr(
        "candidate_id",
        "provider",
        "account",
        "service_id",
        "alternate_id",
        "customer_service_id",
        "period_start AS billed_from",
        "period_end AS billed_to",
        "amount AS billing_amount",
    )


def _select_best_matches(matches: Matches) -> DataFrame:
    """Return each lookup's best-tier rule, along with the matched record if that tier has exactly one."""
    rule_expr = "struct(rule_status <> 'verified' AS unverified, rule_id, rule_status, allow_shared_candidate) AS rule"
    record_exprs = (
        f"CASE WHEN is_sole THEN {name} END AS {name}" for name in _RECORD_COLUMNS
    )
    return matches.hits.filter("is_lead AND best_tier").selectExpr(
        _LOOKUP_KEY_EXPR, *_SLICE_KEY, rule_expr, *record_exprs
    )
