"""Detect sensitive names and values that must never appear in a request, a note or an audit table."""

from __future__ import annotations

import re

from tallygate.functions.sql import holds, literal

MAX_STRING_LENGTH = 4096

# Property names containing any of these patterns are prohibited (case-insensitive).
SECRET_NAME_FRAGMENTS = (
    "password",
    "passwd",
    "secret",
    "token",
    "authorization",
    "private[_-]?key",
    "certificate",
    "credential",
    "cookie",
    "graph[_-]?(?:url|body|query|scope)",
    "shell",
    "command",
)

# Patterns for secret-like values: a bearer header, a PEM private key and a three-part signed token (such as a JWT).
BEARER_HEADER = r"(?i)\ABearer[\p{IsWhite_Space}\x1c-\x1f]"
PRIVATE_KEY_HEADER = r"(?iu)-----BEGIN [A-Z ]*PRIVATE KEY-----"
SIGNED_TOKEN = r"\A[A-Za-z0-9_-]{20,}+\.[A-Za-z0-9_-]{20,}+\.[A-Za-z0-9_-]{20,}+\n?\z"


def is_secret_name(name: str) -> str:
    """Check whether a property name suggests a credential or a raw command."""
    return f"({name} RLIKE {literal('(?iu)' + '|'.join(SECRET_NAME_FRAGMENTS))})"


def is_secret_value(text: str) -> str:
    """Check whether `text` matches a credential pattern."""
    return f"""({text} RLIKE {literal(BEARER_HEADER)} OR {text} RLIKE {literal(SIGNED_TOKEN)}
        OR (contains({text}, '-----') AND {text} RLIKE {literal(PRIVATE_KEY_HEADER)}))"""


def is_oversized(text: str) -> str:
    """Check whether `text` exceeds `MAX_STRING_LENGTH` and could therefore conceal a payload."""
    return f"(length({text}) > {MAX_STRING_LENGTH})"


def is_sensitive(text: str) -> str:
    """Check whether `text` must be excluded from audit exports. Null input returns false."""
    return holds(f"{is_oversized(text)} OR {is_secret_value(text)}")


def null_if_secret(text: str) -> str:
    """Return null if `text` matches a credential pattern, otherwise `text` regardless of its length."""
    return f"CASE WHEN NOT {is_secret_value(text)} THEN {text} END"


def may_contain_secrets(json_text: str) -> str:
    """Build a cheap prefilter on raw JSON that is false only if no key or string can be prohibited.

    Escapes and non-ASCII characters could obfuscate a keyword, so text containing them always gets the full check.
    """
    keywords = {
        re.match("[a-z]+", fragment).group() for fragment in SECRET_NAME_FRAGMENTS
    } | {"bearer", "-----begin"}
    contains_keyword = " OR ".join(
        f"contains(lowered, '{keyword}')" for keyword in sorted(keywords)
    )
    return rf"""(octet_length({json_text}) > least(length({json_text}), {MAX_STRING_LENGTH})
        OR contains({json_text}, '\\') OR {json_text} RLIKE {literal(r"\.[A-Za-z0-9_-]{20,}+\.")}
        OR exists(array(lower({json_text})), lowered -> {contains_keyword}))"""
