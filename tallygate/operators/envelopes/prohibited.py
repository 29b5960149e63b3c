"""Find secret-like names, secret-like values and oversized strings in JSON, without exposing the values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.json import extract_keys_and_strings
from tallygate.functions.secrets import (
    is_oversized,
    is_secret_name,
    is_secret_value,
    may_contain_secrets,
)
from tallygate.functions.sql import evaluate_once, matching_labels, let
from tallygate.operators.envelopes.tokens import resolve_marked_paths, tokenize_payloads

# SQL condition for each kind of finding, applied to a key (`name`) or a string value (`text`).
_FINDING_CONDITIONS = {
    "name": is_secret_name("name"),
    "oversized": is_oversized("text"),
    "value": f"NOT {is_oversized('text')} AND {is_secret_value('text')}",
}


def finding_kinds(payload: str) -> str:
    """Build a SQL expression listing the finding kinds (`name`, `oversized`, `value`) anywhere in valid JSON text."""
    conditions = {
        kind: f"exists(found.strings, text -> {condition})"
        for kind, condition in _FINDING_CONDITIONS.items()
    }
    conditions["name"] = f"exists(found.names, name -> {_FINDING_CONDITIONS['name']})"
    matched_kinds = let(
        "found", extract_keys_and_strings(payload), matching_labels(conditions)
    )
    return f"if({may_contain_secrets(payload)}, {matched_kinds}, array())"


def locate_findings(messages: DataFrame) -> DataFrame:
    """Return `(message_id, path, finding)` for every finding in valid JSON payloads of any depth or length.

    Only messages with a finding are shuffled and tokenized.
    """
    tokens = tokenize_payloads(messages.filter(f"size({finding_kinds('payload')}) > 0"))
    marked_tokens = evaluate_once(
        tokens, marks=matching_labels(_FINDING_CONDITIONS)
    ).drop("text")
    return (
        resolve_marked_paths(marked_tokens)
        .selectExpr("message_id", "path", "explode(marks) AS finding")
        .distinct()
    )
