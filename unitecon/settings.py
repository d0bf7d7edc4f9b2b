"""Business constants of the reports, kept in one frozen object.

Every job takes an optional ``settings`` argument; the defaults below are the
values the lifetime-value report was defined with.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime


@dataclass(frozen=True)
class Settings:
    # Label of the subtotal row over all sources; no stored source may use it.
    total_label: str = "total"
    # Label for users whose stored source is missing.
    unknown_label: str = "unknown"
    # Label for referral links whose owner has no known source.
    other_referrer_label: str = "other_user_source"
    # Withdrawal type of actions charged to a subscription plan.
    plan_withdrawal: str = "subscription"
    # Subscription type of the free trial tier.
    free_tier: str = "free"
    # Action types and the column suffix each one gets in the reports.
    action_suffixes: tuple[tuple[str, str], ...] = (
        ("text", "text_web"),
        ("picture_audio", "pic_audio"),
        ("file_video", "file_video"),
    )
    # Free-tier quotas per subscription period, by action type.
    free_quotas: tuple[tuple[str, int], ...] = (
        ("text", 50),
        ("picture_audio", 10),
        ("file_video", 3),
    )
    # Currency units per US dollar; any other currency is worth 0 dollars.
    usd_rates: tuple[tuple[str, float], ...] = (("RUB", 100.0), ("XTR", 80.0))
    # Purchase labels ("purpose details") of packages and their column suffixes.
    package_labels: tuple[tuple[str, str], ...] = (
        ("package Photo&Audio", "photo_audio"),
        ("package File&Video", "file_video"),
        ("package Text", "text_web"),
    )
    # Paid tiers (payment details) and their column suffixes.
    tariff_labels: tuple[tuple[str, str], ...] = (
        ("basic", "basic"),
        ("text&web", "text"),
        ("small", "small"),
        ("medium", "medium"),
    )
    # Purpose of package payments.
    package_purpose: str = "package"
    # The referral source and the fixed reward cost that replaces its spend.
    referral_source: str = "users_referal"
    referral_reward_cost: float = 0.0992
    # Status of a successful referral link use.
    success_status: str = "success"
    # Purchases a paying user is expected to make over their lifetime.
    lifetime_purchases: float = 2.5
    # Report defaults for assumptions that are not supplied.
    default_use_rate: float = 1.0
    default_package_price: float = 2.0
    # Days after a paid period's end within which a new period counts as a renewal.
    renewal_grace_days: int = 3
    # Days after registration within which a first payment counts as conversion.
    payer_window_days: int = 30
    # Width in days of the time buckets that spread interval joins of one user.
    interval_bucket_days: int = 7
    # Target relative standard deviation of approximate distinct counts.
    approx_distinct_rsd: float = 0.01
    # Accuracy parameter of approximate percentiles (rank error about 1/accuracy).
    approx_percentile_accuracy: int = 1000
    # Count only actions and payments from ``since`` on and before ``until`` (None: no bound).
    since: datetime | None = None
    until: datetime | None = None
    # Folders that a loading job wrote, by table name.  They hold each row once, so
    # reports read them in place of the raw table and look for no copies.
    loaded: Mapping[str, str] = field(default_factory=dict)

    @property
    def action_types(self) -> tuple[str, ...]:
        return tuple(a for a, _ in self.action_suffixes)


DEFAULTS = Settings()
