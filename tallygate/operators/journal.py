"""Event filtering and ordering helpers shared by the run journal and the ticket journal.

Events can arrive late, out of order and more than once. Rules therefore evaluate deduplicated events in
*journal order*: by timestamp, then by event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.functions.sql import is_in

JOURNAL_ORDER = ("ts", "event_id")


def filter_events(journal: DataFrame, *kinds: str) -> DataFrame:
    """Filter events by kind without deduplicating; redeliveries do not affect first, last and any aggregates."""
    return journal.filter(is_in("kind", kinds))


def get_distinct_events(journal: DataFrame, *kinds: str) -> DataFrame:
    """Return events of the given kinds, deduplicated by `event_id`."""
    return filter_events(journal, *kinds).dropDuplicates(["event_id"])


def event_struct(*fields: str, where: str | None = None) -> str:
    """Build an event struct expression that sorts in journal order; null if `where` is given and not satisfied."""
    struct_expr = f"struct({', '.join([*JOURNAL_ORDER, *fields])})"
    return f"CASE WHEN {where} THEN {struct_expr} END" if where else struct_expr


def first_event(*fields: str, where: str | None = None) -> str:
    """Build an aggregate expression for the group's first event in journal order, with the given fields."""
    return f"min({event_struct(*fields, where=where)})"


def last_event(*fields: str, where: str | None = None) -> str:
    """Build an aggregate expression for the group's last event in journal order, with the given fields."""
    return f"max({event_struct(*fields, where=where)})"
