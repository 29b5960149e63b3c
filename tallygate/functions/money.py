"""Exact monetary arithmetic. Amounts are decimals from parsing through aggregation, never doubles."""

from __future__ import annotations

from tallygate.functions.text import full_match

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"
AMOUNT_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]{1,6})?"


def is_amount(text: str) -> str:
    """Check whether `text` is a plain decimal. A cast alone would accept `1e3` and round extra digits."""
    return f"coalesce({full_match(f'trim({text})', AMOUNT_PATTERN)}, false)"


def cast_amount(text: str) -> str:
    """Cast `text` to an exact decimal. Assumes it has already been validated as an amount."""
    return f"try_cast(trim({text}) AS {AMOUNT_TYPE})"


def parse_amount(text: str) -> str:
    """Parse `text` as an exact decimal, returning null if it is not a valid amount."""
    return f"CASE WHEN {is_amount(text)} THEN {cast_amount(text)} END"


def round_to_cents(amount: str) -> str:
    """Round `amount` to two decimal places, with ties rounded away from zero."""
    return f"CAST(round({amount}, 2) AS {AMOUNT_TYPE})"


def total(amount: str, condition: str = "true") -> str:
    """Aggregate the exact sum of `amount` over rows matching `condition`, returning 0 if none match."""
    return f"CAST(coalesce(sum(CASE WHEN {condition} THEN {amount} END), 0) AS {TOTAL_TYPE})"
