"""String expressions. Trimming removes only spaces; a value is blank if it is null or empty after trimming."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from tallygate.functions.sql import literal


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces from `text`, returning null if it is blank."""
    return f"CASE WHEN trim({text}) <> '' THEN trim({text}) END"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or only spaces."""
    return f"coalesce(trim({text}) = '', true)"


def full_match(text: str, pattern: str) -> str:
    """Check whether `pattern` matches all of `text`. Unlike a `$` anchor, this rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def strip_leading_zeros(text: str) -> str:
    """Strip leading zeros from `text`. An all-zero string becomes a single zero."""
    return f"CASE WHEN ltrim('0', {text}) = '' THEN left({text}, 1) ELSE ltrim('0', {text}) END"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def file_extension(filename: str) -> str:
    """Return the lowercased text after the last dot in `filename`, or an empty string if there is no dot."""
    return f"if(contains({filename}, '.'), lower(substring_index({filename}, '.', -1)), '')"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8 and strip a leading byte-order mark, returning null if invalid."""
    body = f"if(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content})"
    return f"try_validate_utf8(CAST({body} AS string))"
