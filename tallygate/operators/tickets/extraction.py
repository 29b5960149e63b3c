"""Extract facts from ticket text as proposed input for triage.

Each clause is parsed independently. Negated requests, completed work and references to non-target people are
ignored, and a later correction retracts the value it corrects. Identifiers are matched by regex. Operations are
classified by a model trained on triaged tickets (see `wording`), with no fallback to the closest operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.sql import (
    evaluate_once,
    first_match,
    matching_labels,
    literal,
    to_named_columns,
    is_in,
)
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.tickets.notes import EFFECTS
from tallygate.operators.tickets.planning import triage
from tallygate.operators.tickets.wording import (
    train_phrase_classifier,
    classify_phrases,
)
from tallygate.session import materialize

UNSUPPORTED = "unsupported"
# Minimum fraction of a phrase's unigrams and bigrams that must be in its label's vocabulary.
MIN_FAMILIARITY = 0.75
MIN_FAMILIARITY_TO_STOP = 0.5

_OPERATIONS = (*EFFECTS, UNSUPPORTED)

_CLAUSE_END_PATTERN = r"(?iU)(?<=[.!?;])\s++|[\r\n]++|(?:,|\s(?:and|but))\s++(?=but\b|(?:please )?(?:do not|don['’]t|never)\b)"
_NEGATION_PATTERN = (
    r"(?:do not|don['’]t|never|not asking \w+ to|no need to|(?:must|should) not be)"
)
_NEGATED_ACTION_PATTERN = (
    rf"{_NEGATION_PATTERN}\s++(?!forget|hesitate|know|have|able)\w+"
)
_COMPLETED_PATTERN = r"already had|helped us|(?:is|was|has been) (?:done|completed)"
_COURTESY_PATTERN = r"hello|hi|please|pls|kindly|(?:could|can|would) you|(?:we|I) need you to|(?:do not|don['’]t) forget to"
_CORRECTION_PATTERN = r"mistake|instead|rather than|I meant|correction|replace"

_GUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_IDENTIFIER_PATTERN = (
    rf"(?<![\w.*+-])(?:[\w.*+-]++@[\w-]++(?:\.[\w-]++)++|HR-[\w*-]++|{_GUID_PATTERN})"
)
_ID_PREFIX_PATTERN = (
    r"""(?:[\s:=("']|\b(?:with|id|named|called|is|the|user|employee)\b)*+"""
)
_CUSTOMER_PATTERN = r"\bCUS-[\w-]++"
_RESOURCE_PATTERN = rf"\b(group|list|licen[cs]e|seat|subscription|sku|role|item)\b{_ID_PREFIX_PATTERN}({_GUID_PATTERN})\)?"
_NON_TARGET_PATTERN = (
    rf"(?:^\W*+from|\b(?:sent by|requested by|manager|cc|questions go to|write to|tenant|trace|password|secret|token))"
    rf"\b{_ID_PREFIX_PATTERN}{_IDENTIFIER_PATTERN}|{_IDENTIFIER_PATTERN}(?=\W*+in copy)|^\W*+{_IDENTIFIER_PATTERN}\W*+$|://\S++"
)
_RETRACTION_PATTERN = r"\b(?:not|rather than|instead of|replace)"
_RETRACTED_ID_PATTERN = rf"""(?:{_RETRACTION_PATTERN}{_ID_PREFIX_PATTERN}|(?={_IDENTIFIER_PATTERN}"? was a mistake))({_IDENTIFIER_PATTERN})"""

# Regex replacements that normalize a clause into phrases: "_" masks any reference to a person, "|" delimits phrases.
_PHRASE_REPLACEMENTS = (
    (_RESOURCE_PATTERN, "$1"),
    (rf"\b\p{{L}}++\s++[(<](?:\p{{L}}++ )*+{_IDENTIFIER_PATTERN}[)>]", "_"),
    (
        rf"(?:\b(?:the )?(?:user|employee|everyone at)\s++(?:with id )?)?{_IDENTIFIER_PATTERN}",
        "_",
    ),
    (rf"""{_CUSTOMER_PATTERN}|\([^()]*+\)|"[^"_]*+"|(?<=_)\W*+and _""", ""),
    (r"(?<=\w )(?-i:\p{Lu}\p{Ll}++)\b", "_"),
    (rf"\b(?:{_COURTESY_PATTERN})\b", ""),
    (r"[:=+|]", "|"),
    (r"[^\w|]++", " "),
)


def extract_facts(
    tickets: DataFrame, texts: DataFrame, triaged: DataFrame
) -> DataFrame:
    """Extract each ticket's facts, using the `tickets` column names and a classifier trained on `triaged`.

    `description` is only a summary, so it is used only when `texts` has no letter or form for the ticket. A variant
    of a known request with out-of-vocabulary words is labeled `unsupported`. `in_scope` is null when the text is
    neither a request nor clearly unrelated. Missing fields and ambiguities reflect what the author states.
    The output contains no free text.
    """
    clauses = materialize(_split_clauses(tickets, texts))
    phrases = clauses.selectExpr(
        "ticket_id", "is_summary", "counts", "explode(phrases) AS phrase"
    ).distinct()
    examples = skew_join(phrases, _select_labels(triaged), "ticket_id")
    classifier = train_phrase_classifier(
        examples.selectExpr("struct(ticket_id, is_summary) AS bag", "labels", "phrase")
    )

    label = f"""CASE
        WHEN NOT {is_in("label", _OPERATIONS)} THEN if(familiarity >= {MIN_FAMILIARITY_TO_STOP}, label, NULL)
        WHEN new_words > 0 THEN if(is_variant, '{UNSUPPORTED}', NULL)
        WHEN familiarity >= {MIN_FAMILIARITY} THEN label END"""
    phrase_labels = (
        classify_phrases(phrases.filter("counts"), classifier)
        .selectExpr("phrase", f"{label} AS value")
        .dropna()
    )
    ticket_labels = skew_join(
        phrases.filter("counts"), phrase_labels, "phrase"
    ).selectExpr("ticket_id", "'label' AS field", "value")

    field_aggs = {
        f"{field}s": f"sort_array(collect_set(value) FILTER (WHERE field = '{field}'))"
        for field in ("customer", "identifier", "resource", "correction", "label")
    }
    statements = _filter_active_statements(clauses.filter("counts")).unionByName(
        ticket_labels, allowMissingColumns=True
    )
    all_ticket_rows = statements.unionByName(
        tickets.selectExpr("ticket_id", "true AS is_known"), allowMissingColumns=True
    )
    ordered_identifiers = "sort_array(collect_list(struct(since, value)) FILTER (WHERE field = 'identifier')).value"
    ticket_fields = all_ticket_rows.groupBy("ticket_id").agg(
        *to_named_columns(
            is_known="bool_or(is_known)", mentioned=ordered_identifiers, **field_aggs
        )
    )
    return _to_facts(_with_corrected_resources(ticket_fields.filter("is_known")))


def compute_agreement(extracted: DataFrame, triaged: DataFrame) -> DataFrame:
    """Compute extraction accuracy against the `triaged` tickets, per `fact` and for all facts combined.

    `rejection` is recall: the fraction of tickets rejected by triage that their extracted facts would also reject.
    """
    fact_exprs = {"in_scope": "in_scope", "operations": _known_operations()}
    fact_exprs |= {
        name: _normalize_values(name) for name in ("customer_ids", "targets")
    }
    fact_exprs |= {
        name: f"nullif(lower(trim({name})), '')"
        for name in ("identifier_type", "resource_id")
    }
    fact_exprs |= {
        name: f"size({_normalize_values(name)}) > 0"
        for name in ("missing_fields", "ambiguities")
    }
    facts = f"struct({', '.join(f'{value} AS {name}' for name, value in fact_exprs.items())})"
    predicted, expected = (
        triage(df).selectExpr(
            "ticket_id",
            f"{facts} AS {side}",
            f"triage_code IS NOT NULL AS {side}_reject",
        )
        for df, side in ((extracted, "ours"), (triaged, "theirs"))
    )
    comparisons = {name: f"ours.{name} <=> theirs.{name}" for name in fact_exprs}
    comparisons |= {
        "all": "ours <=> theirs",
        "rejection": "CASE WHEN theirs_reject THEN ours_reject END",
    }
    agreement = (
        predicted.join(expected, "ticket_id")
        .select(*to_named_columns(**comparisons))
        .unpivot([], list(comparisons), "fact", "agrees")
    )
    return agreement.groupBy("fact").agg(
        *to_named_columns(tickets="count(agrees)", accuracy="avg(int(agrees))")
    )


def _select_labels(triaged: DataFrame) -> DataFrame:
    label_conditions = {
        "unrelated": "NOT in_scope",
        "unsure": "in_scope IS NULL",
        "unspecified": f"in_scope AND size({_normalize_values('operations')}) = 0",
        "gap": f"size({_normalize_values('missing_fields')}) > 0",
        "doubt": f"size({_normalize_values('ambiguities')}) > 0",
    }
    labels = f"concat(if(in_scope, {_known_operations()}, array()), {matching_labels(label_conditions)})"
    return triaged.selectExpr("ticket_id", f"{labels} AS labels")


def _normalize_values(values: str) -> str:
    return f"sort_array(array_except(transform(coalesce({values}, array()), v -> lower(trim(v))), array('', NULL)))"


def _known_operations() -> str:
    operation_labels = f"transform({_normalize_values('operations')}, name -> if({is_in('name', EFFECTS)}, name, '{UNSUPPORTED}'))"
    return f"sort_array(array_distinct({operation_labels}))"


def _to_facts(ticket_fields: DataFrame) -> DataFrame:
    def has_any_label(*labels: str) -> str:
        return f"arrays_overlap(labels, {literal(labels)})"

    is_request = has_any_label(*_OPERATIONS, "unspecified")
    in_scope = first_match(
        (None, has_any_label("unsure")),
        (True, is_request),
        (False, has_any_label("unrelated")),
    )
    first_identifier = "get(array_intersect(mentioned, identifiers), 0)"
    identifier_type = first_match(
        ("user_principal_name", f"contains({first_identifier}, '@')"),
        ("immutable_create_key", f"startswith({first_identifier}, 'HR-')"),
        ("object_id", f"{first_identifier} IS NOT NULL"),
    )
    return ticket_fields.selectExpr(
        "ticket_id",
        f"{in_scope} AS in_scope",
        "customers AS customer_ids",
        f"array_intersect(labels, {literal(_OPERATIONS)}) AS operations",
        "identifiers AS targets",
        f"{identifier_type} AS identifier_type",
        "CASE WHEN size(resources) = 1 THEN resources[0] END AS resource_id",
        f"{matching_labels({'details that are to follow': has_any_label('gap')})} AS missing_fields",
        f"{matching_labels({'stated doubt': has_any_label('doubt'), 'several resources': 'size(resources) > 1'})} AS ambiguities",
    )


def _with_corrected_resources(ticket_fields: DataFrame) -> DataFrame:
    """Apply corrections to resource IDs. Corrections are untyped, so an ID replacing a resource is a resource, not a user."""
    resource_corrections = "filter(transform(corrections, pair -> split(pair, ' ')), ids -> array_contains(resources, ids[0]))"
    retracted_ids, replacement_ids = (
        f"array_compact(transform({resource_corrections}, ids -> get(ids, {index})))"
        for index in (0, 1)
    )
    return ticket_fields.selectExpr(
        "* EXCEPT (resources, identifiers)",
        f"array_union(array_except(resources, {retracted_ids}), {replacement_ids}) AS resources",
        f"array_except(identifiers, {replacement_ids}) AS identifiers",
    )


def _split_clauses(tickets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per clause with its `position` in written order, `phrases` and identifier `statements`."""
    requests = texts.filter(
        "kind IN ('letter', 'form') AND trim(body) <> ''"
    ).selectExpr("ticket_id", "1 AS is_told")
    summaries = tickets.join(requests.distinct(), "ticket_id", "left").selectExpr(
        "ticket_id", "description AS body", "is_told IS NULL AS counts"
    )
    all_texts = texts.selectExpr("*", "true AS counts").unionByName(
        summaries, allowMissingColumns=True
    )
    clauses = all_texts.selectExpr(
        "*",
        f"posexplode(split(body, {literal(_CLAUSE_END_PATTERN)})) AS (place, whole)",
    )
    clause = f"if({_contains_pattern(f'{_NEGATED_ACTION_PATTERN}|{_COMPLETED_PATTERN}', 'whole')}, '', {_regexp_replace('whole', _NON_TARGET_PATTERN, '')})"
    clauses = evaluate_once(clauses.filter("whole <> ''"), clause=clause)
    retracted_ids = f"if({_contains_pattern(_CORRECTION_PATTERN, 'clause')}, {_regexp_extract_all(_RETRACTED_ID_PATTERN, group=1)}, array())"
    clauses = evaluate_once(clauses, corrected=retracted_ids)

    identifiers = f"array_except({_regexp_extract_all(_IDENTIFIER_PATTERN, _regexp_replace('clause', _RESOURCE_PATTERN, ''))}, corrected)"
    field_exprs = {
        "customer": _regexp_extract_all(_CUSTOMER_PATTERN, "upper(whole)"),
        "identifier": identifiers,
        "correction": f"transform(corrected, wrong -> lower(concat_ws(' ', wrong, {identifiers})))",
        "resource": _regexp_extract_all(_RESOURCE_PATTERN, "lower(clause)", 2),
    }

    def build_statements(field: str, values: str, asserted: bool = True) -> str:
        value = (
            "if(v ILIKE 'hr-%', upper(v), lower(v))" if field == "identifier" else "v"
        )
        return f"transform({values}, v -> struct('{field}' AS field, {value} AS value, {asserted} AS asserted))"

    statements = [
        *(build_statements(*entry) for entry in field_exprs.items()),
        build_statements("identifier", "corrected", asserted=False),
    ]
    normalized_clause = "clause"
    for pattern, replacement in _PHRASE_REPLACEMENTS:
        normalized_clause = _regexp_replace(normalized_clause, pattern, replacement)
    return clauses.selectExpr(
        "ticket_id",
        "text_id IS NULL AS is_summary",
        "counts",
        "struct(written_at, text_id, place) AS position",
        f"concat({', '.join(statements)}) AS statements",
        f"array_remove(split(trim(lower({normalized_clause})), ' ?[|] ?'), '') AS phrases",
    )


def _filter_active_statements(clauses: DataFrame) -> DataFrame:
    """Return the `field`, `value` and first position (`since`) of each statement that was not later retracted."""
    statements = clauses.selectExpr(
        "ticket_id", "position", "posexplode(statements) AS (rank, statement)"
    )
    statement_aggs = to_named_columns(
        stands="max(struct(position, statement.asserted)).asserted",
        since="min(struct(position, rank))",
    )
    return (
        statements.groupBy("ticket_id", "statement.field", "statement.value")
        .agg(*statement_aggs)
        .filter("stands")
    )


def _contains_pattern(pattern: str, text: str) -> str:
    return f"({text} RLIKE {literal(rf'(?iU)\b(?:{pattern})\b')})"


def _regexp_extract_all(pattern: str, text: str = "clause", group: int = 0) -> str:
    return f"regexp_extract_all({text}, {literal('(?iU)' + pattern)}, {group})"


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return (
        f"regexp_replace({text}, {literal('(?iU)' + pattern)}, {literal(replacement)})"
    )
