"""Strict JSON helpers for Spark's variant type: no type coercion, and JSON null is distinct from a missing value.

Functions that return keys, strings or JSON text resolve placeholders using the `outsized` column added by
`with_parsed_json`.
"""

from __future__ import annotations

from collections.abc import Iterable

from tallygate.functions.sql import let, literal

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"?'

_JSON_TOKEN_PATTERN = literal(STRING_TOKEN + '|[-0-9][-+.0-9eE]*+|[^"0-9-]++')
# Matches up to a million characters of a string without splitting an escape sequence or an escaped surrogate pair.
_STRING_CHUNK_PATTERN = literal(
    r"(?i)(?:[^\\]{1,1000}+|\\ud[89ab]..\\ud[c-f]..|\\u....|\\.){1,1000}+"
)


def parse_strict_json(text: str) -> str:
    """Parse `text` as a variant, returning null unless it is exactly one standard JSON value.

    Spark rejects duplicate keys and NaN but ignores trailing text. To detect it, the value is parsed as the
    first element of an array whose second element is a sentinel: a hash of `text`, which cannot occur in
    `text` itself. See `deep_json` for input of arbitrary size.
    """
    wrapped = f"""try_parse_json(concat('[', {text}, ',"', sha1({text}), '"]'))"""
    is_complete = f"try_variant_get(pair, '$[1]', 'string') = sha1({text})"
    return let(
        "pair",
        wrapped,
        f"CASE WHEN {is_complete} THEN try_variant_get(pair, '$[0]') END",
    )


def value_at(document: str, path: str = "", as_type: str = "variant") -> str:
    """Return the value at a dot-separated `path` of literal keys, or null if it is missing."""
    return f"try_variant_get({document}, {literal(f'$.{path}' if path else '$')}, '{as_type}')"


def object_at(document: str, path: str = "") -> str:
    """Return the JSON object at `path` as a map, or null for any other type."""
    return value_at(document, path, "map<string, variant>")


def members_at(document: str, path: str = "") -> str:
    """Like `object_at`, but also restore oversized keys. Use this when reading the keys themselves."""
    return f"transform_keys({object_at(document, path)}, (name, value) -> {_resolve_placeholder('name')})"


def list_at(document: str, path: str = "") -> str:
    """Return the elements of the JSON array at `path`, or null for any other type."""
    return value_at(document, path, "array<variant>")


def is_string(value: str) -> str:
    """Check whether a variant is a JSON string."""
    return f"(schema_of_variant({value}) = 'STRING')"


def as_string(value: str) -> str:
    """Return the text of a variant that holds a JSON string."""
    return _resolve_placeholder(f"string({value})")


def to_json_string(value: str) -> str:
    """Serialize a variant to compact JSON with deterministic key order."""
    tokens = f"regexp_extract_all(to_json({value}), {_JSON_TOKEN_PATTERN}, 0)"
    restored = (
        f"array_join(transform({tokens}, token -> {_resolve_placeholder('token')}), '')"
    )
    return f"if(outsized IS NULL, to_json({value}), {restored})"


def string_at(document: str, path: str) -> str:
    """Return the JSON string at `path`, or null for any other type."""
    return f"CASE WHEN {is_string(value_at(document, path))} THEN {_resolve_placeholder(value_at(document, path, 'string'))} END"


def strings_at(document: str, paths: Iterable[str]) -> str:
    """Like `string_at`, but return an array with one element per path."""
    values = ", ".join(value_at(document, path) for path in paths)
    return f"transform(array({values}), value -> CASE WHEN {is_string('value')} THEN {as_string('value')} END)"


def equals_constant(document: str, path: str, constant: str) -> str:
    """Check whether the value at `path` matches the JSON `constant` in both type and value."""
    return f"(to_json({value_at(document, path)}) = {literal(constant)})"


def json_type(value: str) -> str:
    """Return the JSON Schema type of a variant: string, boolean, integer, number, array, object or null."""
    large_integer_pattern = literal(r"^DECIMAL\((19|[23][0-9]),0\)$")
    type_expr = f"""CASE spark_type WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'BIGINT' THEN 'integer' WHEN 'OBJECT' THEN 'object' WHEN 'VOID' THEN 'null'
        ELSE if(spark_type RLIKE {large_integer_pattern}, 'integer', 'number') END"""
    return let(
        "spark_type", f"substring_index(schema_of_variant({value}), '<', 1)", type_expr
    )


def to_canonical_json(value: str) -> str:
    """Serialize a variant to a canonical form for equality checks, ignoring key order and number formatting."""
    tokens = f"regexp_extract_all({to_json_string(value)}, {_JSON_TOKEN_PATTERN}, 0)"
    return f"array_join(transform({tokens}, token -> if(token RLIKE '^[-0-9]', {_normalize_number('token')}, token)), '')"


def to_multiset_json(value: str) -> str:
    """Serialize a variant to JSON, sorting a top-level array for order-insensitive comparison."""
    items = f"array_join(sort_array(transform({list_at(value)}, item -> {to_json_string('item')})), ',')"
    return f"coalesce(concat('[', {items}, ']'), {to_json_string(value)})"


def unescape_string(token: str) -> str:
    """Unquote and unescape a JSON string, decoding in chunks to stay within Spark's parser limits."""
    body = f"substring({token}, 2, length({token}) - 2)"
    chunks = f"""concat('["', array_join(regexp_extract_all({body}, {_STRING_CHUNK_PATTERN}, 0), '","'), '"]')"""
    return rf"if(contains({token}, '\\'), array_join(from_json({chunks}, 'array<string>'), ''), {body})"


def extract_keys_and_strings(text: str) -> str:
    """Extract all keys and string values from valid JSON `text`, unescaped, as `struct(names, strings)`.

    JSON has no quotes outside strings, so a single regex pass finds them at any nesting depth.
    """
    tokens = f"regexp_extract_all({text}, {literal(STRING_TOKEN + r'(?:\s*+:)?')}, 0)"
    keys = r"transform(filter(tokens, token -> endswith(token, ':')), token -> rtrim(': \t\r\n', token))"
    strings = "filter(tokens, token -> NOT endswith(token, ':'))"
    decoded = [
        f"transform({quoted}, token -> {unescape_string('token')})"
        for quoted in (keys, strings)
    ]
    return let(
        "tokens", tokens, f"struct({decoded[0]} AS names, {decoded[1]} AS strings)"
    )


def _resolve_placeholder(text: str) -> str:
    return f"coalesce(try_element_at(outsized, {text}), {text})"


def _normalize_number(number: str) -> str:
    """Normalize a JSON number to its sign, significant digits and decimal point position."""
    exponent = f"regexp_extract({number} || 'e0', '[eE]([-+0-9]+)')"
    shift = f"(length(regexp_extract({number}, '([0-9]+)')) + length(ltrim('0', digits)) - length(digits))"
    point_position = f"coalesce(string(try_cast({exponent} AS decimal(37,0)) + {shift}), {exponent} || '+' || {shift})"
    scientific = f"concat(regexp_extract({number}, '(-?)'), btrim(digits, '0'), 'e', {point_position})"
    digits = f"regexp_replace({number}, '[-.]|[eE].*', '')"
    return let("digits", digits, f"if(btrim(digits, '0') = '', '0', {scientific})")
