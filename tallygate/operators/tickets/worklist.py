"""Keyset pagination over the tickets that still need work."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallygate.functions.sql import literal, to_named_columns
from tallygate.operators.distributed.joins import skew_join
from tallygate.operators.journal import filter_events
from tallygate.operators.tickets.planning import (
    AUTOMATION_ASSIGNEE,
    OPEN_STATUSES,
    OUT_OF_SCOPE,
    filter_open_tickets,
)
from tallygate.session import materialize

PAGE_SIZE = 50


class Cursor(NamedTuple):
    """The start of a page: `opened_at` (inclusive), with `after_ticket_id` (exclusive) as the tie-breaker."""

    opened_at: datetime
    after_ticket_id: int | None = None


def get_page(
    tickets: DataFrame,
    events: DataFrame,
    cursor: Cursor,
    limit: int = PAGE_SIZE,
    assignee: str = AUTOMATION_ASSIGNEE,
    statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return the next `limit` open tickets with new event counts, excluding those marked closed or out of scope."""
    start = literal(cursor.opened_at)
    cursor_filter = f"opened_at >= {start}"
    if cursor.after_ticket_id is not None:
        cursor_filter += (
            f" AND (opened_at > {start} OR ticket_id > {cursor.after_ticket_id:d})"
        )
    terminal_events = filter_events(events, "state").filter(
        f"state = 'closed' OR reason_code = '{OUT_OF_SCOPE}'"
    )
    eligible = (
        filter_open_tickets(tickets, assignee, statuses)
        .filter(cursor_filter)
        .join(terminal_events.select("ticket_id").distinct(), "ticket_id", "left_anti")
        .select("opened_at", "ticket_id", "ticket_number")
    )
    # Fetch one extra ticket to detect whether there is a next page.
    page = materialize(
        eligible.orderBy("opened_at", "ticket_id")
        .limit(limit + 1)
        .selectExpr("sort_array(collect_list(struct(*))) AS leading")
        .selectExpr(
            f"size(leading) > {limit:d} AS has_more",
            f"posexplode(slice(leading, 1, {limit:d}))",
        )
        .selectExpr("col.*", "pos + 1 AS position", "has_more")
    )
    recent_events = skew_join(
        events.filter(f"ts > {start}"),
        page.select("ticket_id"),
        "ticket_id",
        "left_semi",
    )
    event_counts = recent_events.groupBy("ticket_id").agg(
        *to_named_columns(events="count(DISTINCT event_id)")
    )
    return page.join(event_counts, "ticket_id", "left").selectExpr(
        "ticket_id",
        "position",
        "ticket_number",
        "opened_at",
        "coalesce(events, 0) AS new_events",
        "has_more",
    )


def next_cursor(page: DataFrame) -> Cursor | None:
    """Return the cursor that follows `page`, or None on the last page. No ticket is skipped or repeated."""
    last_key = (
        page.filter("has_more")
        .selectExpr("max(struct(unix_micros(opened_at), ticket_id))")
        .first()[0]
    )
    return (
        Cursor(
            datetime.fromtimestamp(0, UTC) + timedelta(microseconds=last_key[0]),
            last_key[1],
        )
        if last_key
        else None
    )
