"""Helpers for building SQL rule expressions. Null conditions are treated as false."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Datetimes must be timezone-aware."""
    match value:
        case None:
            return "NULL"
        case bool() | int() | Decimal():
            return str(value)
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
        case datetime() if value.tzinfo is not None:
            return f"TIMESTAMP '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"No SQL literal for {value!r}")


def holds(condition: str) -> str:
    """Coalesce a null `condition` to false."""
    return f"coalesce({condition}, false)"


def is_not_true(condition: str) -> str:
    """Check whether `condition` is false or null."""
    return f"(NOT {holds(condition)})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether `value` is one of the given constants."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def first_match(*cases: tuple[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the constant of the first matching `(constant, condition)` pair."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def switch(value: str, branches: Mapping[object, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that maps `value` to its expression in `branches`."""
    if not branches:
        return otherwise
    cases = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Return a sorted array of the labels whose condition is true."""
    labels = (
        f"CASE WHEN {conditions[label]} THEN {literal(label)} END"
        for label in sorted(conditions)
    )
    return f"array_compact(array({', '.join(labels)}))"


def failed_checks(checks: Mapping[str, str]) -> str:
    """Return a sorted array of the names of checks that evaluate to false or null."""
    return matching_labels({name: is_not_true(check) for name, check in checks.items()})


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so the value is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def count_below(sorted_array: str, value: str) -> str:
    """Count the elements less than `value` in an ascending array, using binary search."""
    steps = f"sequence(int(log2(size({sorted_array}) + 1)), 0, -1)"
    probe = "below + shiftleft(1, step)"
    return f"aggregate({steps}, 0, (below, step) -> if(get({sorted_array}, {probe} - 1) < {value}, {probe}, below))"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword argument names."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, and ensure they are evaluated only once per row.

    Spark inlines plain projections into downstream filters and lambdas, but never inlines
    generator output, so the columns are produced by a single-row generator.
    """
    fields = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
