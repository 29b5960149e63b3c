"""Parse JSON with arbitrary nesting depth and arbitrarily long numbers, keys and strings.

Spark's parser limits each of these, and a message must not bypass checks by exceeding a limit. Fragments that
could exceed one are extracted intact and replaced with short placeholders before parsing. The helpers in
`functions.json` resolve the placeholders whenever a rule reads or serializes a value.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Iterator
from typing import NoReturn

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tallygate.functions.json import parse_strict_json
from tallygate.functions.sql import evaluate_once, is_not_true, literal

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits within which a variant is guaranteed to be lossless: nesting depth, characters per key or string (each
# may take two UTF-16 code units), and characters per number without an exponent.
_LEVELS = 200
_TEXT_CHARS = 25_000
_NUMBER_CHARS = 36
_PLACEHOLDER_PATTERN = re.compile("outsized:[0-9a-f]{64}")
_PARTS_TYPE = pa.struct(
    {"outline": pa.string(), "outsized": pa.map_(pa.string(), pa.string())}
)


class _RawToken(bytes):
    """A JSON number or punctuation token, preserved verbatim."""


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Parse `text` into a `document` variant column and add an `outsized` map of the extracted fragments.

    `document` is null unless `text` is exactly one standard JSON value. Rows within the parser limits have no
    fragments and stay in the JVM. Input that still exceeds the variant size limit (128 MiB of short tokens)
    fails the job instead of being treated as malformed.
    """
    regular_df, oversized_df = _split_by_parser_limits(df, text)
    overflow_error = (
        "raise_error('A JSON text has more short tokens than a variant can hold')"
    )
    document_expr = f"CASE WHEN _parts IS NOT NULL THEN coalesce(try_parse_json(_parts.outline), {overflow_error}) END"
    parsed_df = evaluate_once(
        oversized_df, document=document_expr, outsized="_parts.outsized"
    ).drop("_parts")
    return evaluate_once(regular_df, document=parse_strict_json(text)).unionByName(
        parsed_df, allowMissingColumns=True
    )


def filter_valid_json(df: DataFrame, text: str) -> DataFrame:
    """Keep rows where `text` is exactly one standard JSON value, regardless of size."""
    regular_df, oversized_df = _split_by_parser_limits(df, text)
    return regular_df.filter(f"{parse_strict_json(text)} IS NOT NULL").union(
        oversized_df.dropna(subset="_parts").drop("_parts")
    )


def _split_by_parser_limits(df: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows within the parser limits and the rest, which get `_parts` (null for malformed JSON)."""
    bracket_count = f"octet_length({text}) - octet_length(replace(replace({text}, '[', ''), '{{', ''))"
    number_pattern = literal(
        rf"[:,\[]\s*+-?(?:[0-9.]{{{_NUMBER_CHARS + 1}}}|[0-9.]++[eE])"
    )
    may_exceed_limits = f"octet_length({text}) > {_TEXT_CHARS} OR {bracket_count} > {_LEVELS} OR '[' || {text} RLIKE {number_pattern}"
    parts = arrow_udf(_take_apart, "outline string, outsized map<string, string>")(
        expr(f"make_valid_utf8({text})")
    )
    return df.filter(is_not_true(may_exceed_limits)), df.filter(
        may_exceed_limits
    ).withColumn("_parts", parts)


def _take_apart(texts: pa.Array) -> pa.Array:
    def extract_parts(text: str) -> dict | None:
        try:
            value, outsized = _parse(text), {}
        except ValueError:
            return None
        return {
            "outline": _serialize_json(_replace_oversized(value, _LEVELS, outsized)),
            "outsized": outsized,
        }

    return pa.array(map(extract_parts, texts.to_pylist()), _PARTS_TYPE)


def _parse(text: str) -> object:
    hooks = dict.fromkeys(
        ("parse_int", "parse_float"), lambda digits: _RawToken(digits.encode("ascii"))
    )
    decoder = json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys,
        parse_constant=_raise_invalid_json,
        **hooks,
    )
    recursion_limit = sys.getrecursionlimit()
    if text.count("[") + text.count("{") > recursion_limit:
        # Unlike the C scanner, the pure-Python scanner handles any depth once the recursion limit is raised.
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
    sys.setrecursionlimit(recursion_limit + 2 * len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(recursion_limit)


def _replace_oversized(value: object, levels: int, outsized: dict[str, str]) -> object:
    """Replace oversized fragments of `value` with placeholders.

    Each original is recorded in `outsized` as JSON. Strings are also recorded as plain text.
    """
    match value:
        case dict() if levels:
            return {
                _replace_oversized(key, 0, outsized): _replace_oversized(
                    item, levels - 1, outsized
                )
                for key, item in value.items()
            }
        case list() if levels:
            return [_replace_oversized(item, levels - 1, outsized) for item in value]
        case str() if len(value) <= _TEXT_CHARS and not _PLACEHOLDER_PATTERN.fullmatch(
            value
        ):
            return value
        case _RawToken() if len(value) <= _NUMBER_CHARS and b"e" not in value.lower():
            return value
        case None | bool():
            return value
    serialized = _serialize_json(value)
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    placeholder = f"outsized:{digest}"
    if isinstance(value, str):
        outsized[placeholder] = json.loads(serialized)
    elif isinstance(value, _RawToken):
        # Numbers get a numeric placeholder, one digit over the limit so it can't collide with a real value.
        # The placeholder is an integer exactly when the original is.
        suffix = "1" if value.strip(b"-").isdigit() else "1.5"
        placeholder = _RawToken(
            f"{str(int(digest, 16))[:_NUMBER_CHARS]}{suffix}".encode()
        )
    outsized[_serialize_json(placeholder)] = serialized
    return placeholder


def _serialize_json(value: object) -> str:
    """Serialize to compact JSON with sorted keys. As in Spark, unpaired surrogates become question marks."""
    return "".join(_iter_tokens(value)).encode(errors="replace").decode()


def _iter_tokens(value: object) -> Iterator[str]:
    stack = [value]
    comma = _RawToken(b",")
    colon = _RawToken(b":")
    while stack:
        match value := stack.pop():
            case dict():
                members = [
                    part
                    for key in sorted(value)
                    for part in (comma, key, colon, value[key])
                ]
                stack += reversed([_RawToken(b"{"), *members[1:], _RawToken(b"}")])
            case list():
                items = [part for item in value for part in (comma, item)]
                stack += reversed([_RawToken(b"["), *items[1:], _RawToken(b"]")])
            case _RawToken():
                yield value.decode()
            case _:
                yield json.dumps(value, ensure_ascii=False)


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict[str, object]:
    members = dict(pairs)
    return (
        members if len(members) == len(pairs) else _raise_invalid_json("a repeated key")
    )


def _raise_invalid_json(what: str) -> NoReturn:
    raise ValueError(f"Not standard JSON: {what}")
