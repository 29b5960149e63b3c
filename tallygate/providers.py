"""Declarative, per-supplier configuration.

The suppliers below are fictional. To add a real one, declare a `Provider` and a `Layout` for its
files and pass them to the operators. Split and aggregation rules change with contracts, so they are versioned rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import NamedTuple

# The four account types. They are not interchangeable.
LOOKUP_ACCOUNTS = (
    "supplier_invoice_account",
    "service_provider_account",
    "metadata_account",
)
TYPED_ACCOUNTS = (*LOOKUP_ACCOUNTS, "customer_billing_account")

# Known record families for source rows. Any other family causes the invoice to fail.
CHARGE_FAMILIES = ("rec004", "rec005", "rec006", "rec010", "SRVS", "WUSG", "detail")
HEADER_FAMILIES = ("rec001", "header")
REFERENCE_FAMILIES = (*HEADER_FAMILIES, "rec002", "note")
ACCOUNT_LEVEL_FAMILY = "rec004"


@dataclass(frozen=True)
class Provider:
    """Parsing and billing configuration for one supplier.

    routes: the parser key for each accepted file type.
    routes_by_member: whether to route a ZIP archive by its members' file types instead of its own.
    required_member: a member that must be present, or the archive is rejected.
    strips_leading_zeros: whether the billing system stores service IDs without leading zeros.
    account_level_service: the service ID under which account-level charges are billed.
    billed_month: the billing period's offset from the invoice date, in calendar months.
        Overrides row-level periods. If None, each row's own period is used.
    rounds_to_cents: whether each line is individually rounded to two decimal places.
    splits: the approved share of each component, keyed by charge description.
    aggregated_families: usage families that may be aggregated by service and period.
    """

    name: str
    routes: Mapping[str, str]
    routes_by_member: bool = False
    required_member: str | None = None
    strips_leading_zeros: bool = False
    account_level_service: str | None = None
    billed_month: int | None = None
    rounds_to_cents: bool = False
    splits: Mapping[str, Mapping[str, Decimal]] = field(default_factory=dict)
    aggregated_families: tuple[str, ...] = ()


class RuleError(ValueError):
    """Raised when provider rules would not preserve charge totals or cannot be applied."""


class Rule(NamedTuple):
    """One row in a provider's versioned rule set, with `evidence` of its approval.

    `aggregate` allows aggregating the usage lines of record family `subject`. `split` allocates to `component` its
    `share` of every charge whose description is `subject`. A version containing only `none` has no rules.
    """

    provider: str
    rule_version: int
    kind: str
    subject: str | None
    component: str | None
    share: Decimal | None
    evidence: str


def apply_rules(
    providers: Sequence[Provider], rules: Iterable[Rule], version: int | None = None
) -> tuple[Provider, ...]:
    """Return each provider with its latest rules up to `version`. A version replaces the provider's earlier rules."""
    rules_by_provider: dict[str, dict[int, set[Rule]]] = {
        provider.name: {} for provider in providers
    }
    for rule in rules:
        required_by_kind = {
            "none": (),
            "aggregate": (rule.subject,),
            "split": (rule.subject, rule.component, rule.share),
        }
        is_known = (
            rule.provider in rules_by_provider
            and rule.kind in required_by_kind
            and rule.rule_version is not None
        )
        if not (is_known and rule.evidence and all(required_by_kind[rule.kind])):
            raise RuleError(f"Incomplete rule, or unknown provider or kind: {rule}")
        if version is None or rule.rule_version <= version:
            rules_by_provider[rule.provider].setdefault(rule.rule_version, set()).add(
                rule
            )
    latest_rules = {
        name: versions[max(versions)] if versions else set()
        for name, versions in rules_by_provider.items()
    }
    return tuple(
        _apply_provider_rules(provider, latest_rules[provider.name])
        for provider in providers
    )


def _apply_provider_rules(provider: Provider, rules: set[Rule]) -> Provider:
    families = sorted({rule.subject for rule in rules if rule.kind == "aggregate"})
    if invalid_families := set(families) - set(CHARGE_FAMILIES):
        raise RuleError(
            f"{provider.name} cannot aggregate {sorted(invalid_families)}, which hold no charges"
        )
    splits: dict[str, dict[str, Decimal]] = {}
    for rule in sorted(rule for rule in rules if rule.kind == "split"):
        if (
            splits.setdefault(rule.subject, {}).setdefault(rule.component, rule.share)
            != rule.share
        ):
            raise RuleError(
                f"{provider.name} has two shares for {rule.component} of {rule.subject}"
            )
    for subject, shares in splits.items():
        if sum(shares.values()) != 1 or min(shares.values()) < 0:
            raise RuleError(
                f"The shares of {subject} at {provider.name} must be positive and add up to 1"
            )
    return replace(provider, splits=splits, aggregated_families=tuple(families))


SUPPLIERS = (
    Provider(
        "alder",
        routes={"zip": "record_archive"},
        required_member="rec001.txt",
        strips_leading_zeros=True,
        account_level_service="10000",
    ),
    Provider("teak", routes={"csv": "detail_csv"}),
    Provider(
        "oak",
        routes={"pdf": "page_text", "dat": "voice_records"},
        routes_by_member=True,
    ),
    Provider("vine", routes={"csv": "issue_month_csv"}, billed_month=0),
    Provider("maple", routes={"csv": "prior_month_csv"}, billed_month=-1),
    Provider("elm", routes={"xlsx": "workbook"}, rounds_to_cents=True),
)
# Fallback rules for a data directory with no `provider_rules` table.
DEFAULT_RULES = (
    Rule(
        "alder",
        1,
        "aggregate",
        "rec010",
        None,
        None,
        "Usage is billed as one amount per service and period.",
    ),
    Rule(
        "elm",
        1,
        "split",
        "Shared infrastructure",
        "power",
        Decimal("0.65"),
        "Approved infrastructure split.",
    ),
    Rule(
        "elm",
        1,
        "split",
        "Shared infrastructure",
        "space",
        Decimal("0.35"),
        "Approved infrastructure split.",
    ),
)
PROVIDERS = apply_rules(SUPPLIERS, DEFAULT_RULES)
