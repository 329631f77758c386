"""Replenishment policy: every tunable number of the job, with its default.

One frozen object travels through all operators so that a run is fully
described by (input tables, policy). ``as_of`` replaces every read of the wall
clock, which makes a rerun with the same policy repeatable.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone
from statistics import NormalDist

DEFAULT_AS_OF = datetime(2026, 12, 1, 12, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ApprovalTier:
    """Submissions worth strictly more than ``threshold`` need ``approvers``."""

    level: str
    threshold: float
    approvers: tuple[str, ...]


# Approval ladder, highest first; the last tier catches everything else.
DEFAULT_TIERS: tuple[ApprovalTier, ...] = (
    ApprovalTier("executive", 100000.0, ("vp_operations", "cfo", "ceo")),
    ApprovalTier("director", 50000.0, ("director_supply_chain", "director_finance")),
    ApprovalTier("manager", 10000.0, ("inventory_manager", "procurement_manager")),
    ApprovalTier("supervisor", 0.0, ("inventory_supervisor",)),
)


UNITS = {"d": "days", "h": "hours", "m": "minutes", "s": "seconds"}


def parse_duration(text: str) -> timedelta:
    """A whole number with its unit, as in 24h or 90m."""
    if text[-1:] not in UNITS or not text[:-1].isdigit():
        raise ValueError(f"{text!r} is no duration such as 2d, 24h, 90m or 30s")
    return timedelta(**{UNITS[text[-1]]: int(text[:-1])})


def parse_tiers(text: str) -> tuple[ApprovalTier, ...]:
    """Approval tiers as LEVEL:THRESHOLD:APPROVER,APPROVER, joined by semicolons."""
    tiers = []
    for part in text.split(";"):
        level, threshold, approvers = part.split(":")
        tiers.append(ApprovalTier(level.strip(), float(threshold), tuple(a.strip() for a in approvers.split(","))))
    return tuple(tiers)


def normal_quantile(level: float) -> float:
    """Standard normal quantile (the z score) of a service level."""
    return NormalDist().inv_cdf(level)


@dataclass(frozen=True)
class Policy:
    as_of: datetime = DEFAULT_AS_OF
    # stock counts older than this do not count as available
    freshness: timedelta = timedelta(hours=1)
    overstock_multiple: int = 3
    critical_stock_threshold: int = 5
    # demand history
    history_days: int = 90
    min_history_days: int = 30
    service_level_standard: float = 0.95
    service_level_high: float = 0.99
    service_level_critical: float = 0.995
    planning_lead_time_days: int = 7
    # transfers
    target_days_of_supply: int = 14
    min_transfer_qty: int = 10
    transfer_cost_per_unit: float = 2.50
    distance_factor: float = 1.0
    transfer_days: int = 2
    destination_id: str = "warehouse_central"
    destination_name: str = "Central Warehouse"
    transfer_reason: str = "Excess inventory available at source location"
    # approvals and notifications
    tiers: tuple[ApprovalTier, ...] = field(default=DEFAULT_TIERS)
    auto_approve_threshold: float = 5000.0
    team_emails: str = "inventory@company.com"
    executive_emails: str = "executives@company.com"
    company_domain: str = "company.com"
    refresh_interval: str = "15 minutes"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone (use UTC)")
        object.__setattr__(self, "as_of", self.as_of.astimezone(timezone.utc))

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    def with_settings(self, settings: list[str]) -> "Policy":
        """The policy with values given as text, each as NAME=VALUE."""
        parsers = {timedelta: parse_duration, tuple: parse_tiers, int: int, float: float, str: str}
        changes = {}
        for setting in settings:
            name, _, value = setting.partition("=")
            parse = parsers.get(type(self.__dict__.get(name)))
            if parse is None:
                raise ValueError(f"the policy has no setting {name!r}")
            changes[name] = parse(value)
        return replace(self, **changes)

    @property
    def fresh_since(self) -> datetime:
        """Oldest last_updated that still counts as fresh (inclusive)."""
        return self.as_of - self.freshness

    @property
    def history_start(self) -> datetime:
        """Midnight UTC of the as_of date minus history_days (inclusive)."""
        day = self.as_of.date() - timedelta(days=self.history_days)
        return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)

    @property
    def run_date(self):
        return self.as_of.date()

    @property
    def submission_id(self) -> str:
        return "APPROVAL_" + self.as_of.strftime("%Y%m%d_%H%M%S")

    @property
    def release_id(self) -> str:
        return "RELEASE_" + self.as_of.strftime("%Y%m%d_%H%M%S")

    @property
    def alerts_id(self) -> str:
        return "ALERTS_" + self.as_of.strftime("%Y%m%d_%H%M%S")

    @property
    def z_standard(self) -> float:
        return normal_quantile(self.service_level_standard)

    @property
    def z_high(self) -> float:
        return normal_quantile(self.service_level_high)

    @property
    def z_critical(self) -> float:
        return normal_quantile(self.service_level_critical)
