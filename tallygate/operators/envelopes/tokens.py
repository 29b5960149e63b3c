"""Tokenize JSON messages into one row per token. No parse tree is built, so there is no depth or length limit.

Each message is shuffled once, and all later steps reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.deep_json import filter_valid_json
from tallygate.functions.json import STRING_TOKEN, unescape_string
from tallygate.functions.sql import literal, to_named_columns, switch

# Matches an optional key, followed by a primitive value or an opening or closing bracket.
_TOKEN_PATTERN = literal(
    rf"(?:({STRING_TOKEN})\s*+:\s*+)?({STRING_TOKEN}|[\[\]{{}}]|[^\s,\]}}]++)"
)
_TOKEN_TYPES = {
    "{": "'object'",
    "[": "'list'",
    "}": "'end'",
    "]": "'end'",
    '"': "'string'",
}
_IS_CONTAINER_START = "type IN ('object', 'list')"
_MESSAGE_WINDOW = "OVER (PARTITION BY message_id ORDER BY place)"
_DEPTH_WINDOW = "OVER (PARTITION BY message_id, depth ORDER BY place)"


def tokenize_payloads(messages: DataFrame) -> DataFrame:
    """Return `(message_id, place, name, type, text)` for each token of each distinct message with valid JSON.

    `place` is the token's position in the payload. `type` is `object`, `list`, `end`, `string` or `scalar`.
    Keys and string values are unescaped and never truncated.
    """
    payloads = filter_valid_json(
        messages.select("message_id", "payload"), "payload"
    ).dropDuplicates(["message_id"])
    names, values = (
        f"regexp_extract_all(payload, {_TOKEN_PATTERN}, {group})" for group in (1, 2)
    )
    tokens = f"CAST(arrays_zip({names}, {values}) AS array<struct<name: string, value: string>>)"
    return payloads.selectExpr(
        "message_id", f"posexplode({tokens}) AS (place, token)"
    ).selectExpr(
        "message_id",
        "place",
        f"CASE WHEN token.name <> '' THEN {unescape_string('token.name')} END AS name",
        f"""{switch("left(token.value, 1)", _TOKEN_TYPES, "'scalar'")} AS type""",
        f"CASE WHEN type = 'string' THEN {unescape_string('token.value')} END AS text",
    )


def with_depth(tokens: DataFrame) -> DataFrame:
    """Add each token's nesting `depth`. A bracket counts as outside the container that it opens or closes."""
    open_containers = f"count_if({_IS_CONTAINER_START}) {_MESSAGE_WINDOW} - count_if(type = 'end') {_MESSAGE_WINDOW}"
    return tokens.selectExpr(
        "*", f"{open_containers} - int({_IS_CONTAINER_START}) AS depth"
    )


def resolve_marked_paths(tokens: DataFrame) -> DataFrame:
    """Return `(message_id, path, marks)` for each token with a non-empty `marks` array.

    Marked tokens are numbered in order, so those within any value form a contiguous range. Each value's path segment
    is exploded over that range, so the cost scales with the output size regardless of nesting depth.
    """
    numbered = with_depth(tokens).selectExpr(
        "*",
        f"count_if(size(marks) > 0) {_MESSAGE_WINDOW} AS marked",
        f"lag({_IS_CONTAINER_START}) {_MESSAGE_WINDOW} AS is_first",
    )
    # The next token at the same depth as an opening bracket is its closing bracket.
    values = numbered.selectExpr(
        "*",
        "marked + int(size(marks) = 0) AS first_inside",
        f"if({_IS_CONTAINER_START}, lead(marked) {_DEPTH_WINDOW}, marked) AS last_inside",
        f"count_if(type <> 'end') {_DEPTH_WINDOW} AS number",
    ).filter("type <> 'end'")
    index = f"number - max(if(is_first, number, 0)) {_DEPTH_WINDOW}"
    segments = values.selectExpr(
        "*",
        f"if(depth = 0, '$', coalesce('.' || name, '[' || ({index}) || ']')) AS step",
    )
    exploded = segments.filter("first_inside <= last_inside").selectExpr(
        "*", "explode(sequence(first_inside, last_inside)) AS target"
    )
    path = "array_join(sort_array(collect_list(struct(depth, step))).step, '')"
    return (
        exploded.groupBy("message_id", "target")
        .agg(*to_named_columns(path=path, marks="max_by(marks, depth)"))
        .drop("target")
    )


def compute_payload_sizes(messages: DataFrame) -> DataFrame:
    """Return the value count, depth, and maximum key and string lengths of each distinct message with valid JSON.

    Lengths are measured in code points.
    """
    lengths = tokenize_payloads(messages).selectExpr(
        "* EXCEPT (name, text)", "length(name) AS name", "length(text) AS text"
    )
    aggregates = {"value_count": "count_if(type <> 'end')", "depth": "max(depth)"}
    aggregates |= {
        "longest_name": "coalesce(max(name), 0)",
        "longest_string": "coalesce(max(text), 0)",
    }
    return (
        with_depth(lengths).groupBy("message_id").agg(*to_named_columns(**aggregates))
    )
