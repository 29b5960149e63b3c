"""Reference SQL definitions of each job's expected output, in the DuckDB dialect.

Each definition lives in the `sql` directory next to its job and is written for clarity rather than scale.
Definitions can reference each other by name. The tests compare every job against its definition.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

# Columns omitted from the definitions because only their properties are specified, not their exact values.
UNCHECKED_COLUMNS = {
    "candidate_requests": ("input_hash", "idempotency_key"),
    "close_out_tickets": ("note",),
    "compose_notes_and_alerts": ("note",),
    "plan_changes": ("plan_fingerprint", "note"),
    "read_billing_snapshot": ("schema_fingerprint",),
}


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build a standalone query over the input tables. Dependencies not in `existing_tables` are added as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[cte_name]
        ):
            if (
                dependency in definitions()
                and dependency not in ctes
                and dependency not in existing_tables
            ):
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{definitions()[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
