"""Report parameters and the fixed business vocabulary of the marketplace."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# First day of the reporting history.
HISTORY_START = dt.date(2015, 1, 1)
# as_of used when a caller pins the reports to the published reference run.
STANDARD_AS_OF = dt.date(2021, 9, 22)

# Business constants the reports must use verbatim:
# logistics status codes (1 scheduled, 2 picked up, 4 pickup failed, 5 delivered, 8 cancelled),
STATUS_SCHEDULED = 1
STATUS_PICKED_UP = 2
STATUS_PICKUP_FAILED = 4
STATUS_DELIVERED = 5
STATUS_CANCELLED = 8
# the order status that blocks a scheduled-but-failed pickup from counting,
INVALID_ORDER_STATUS = "INVALID"
# order statuses that count as picked up even without a pickup event,
LIVE_ORDER_STATUSES = (
    "UNPAID",
    "PAID",
    "COMPLETED",
    "ESCROW_CREATED",
    "ESCROW_PENDING",
    "ESCROW_VERIFIED",
    "ESCROW_PAYOUT",
    "ESCROW_PAID",
)
# shipping channels whose orders carry no platform logistics cost (exact code points),
EXCLUDED_CARRIERS = ("Nhanh", "TiếtKiệm", "HỏaTốc")
# substring of a platform-funded free-shipping promotion type,
PLATFORM_FUNDED_FSV_TYPE = "FSS"
# voucher-code prefix whose platform-voucher part the platform does not fund,
EXEMPT_VOUCHER_PREFIX = "SPGC"
# region whose exchange rate converts ad spend, and the tax divisor on revenue,
FX_REGION = "VN"
TAX_DIVISOR = 1.1
# and the cluster labels for cross-border shops and unmapped categories.
CROSS_BORDER_CLUSTER = "CB"
FALLBACK_CLUSTER = "Others"


@dataclass(frozen=True)
class ReportParams:
    """Parameters shared by every step of one report run.

    ``as_of`` is the run date: the window ends the day before it. ``None``
    means today, resolved once by :meth:`resolved` so that every step of a
    run sees the same date.
    """

    as_of: dt.date | None = None
    start_date: dt.date = HISTORY_START
    legacy_cost_start: dt.date = dt.date(2020, 7, 1)
    legacy_cost_end: dt.date = dt.date(2020, 12, 31)
    current_cost_start: dt.date = dt.date(2021, 1, 1)
    fx_region: str = FX_REGION
    tax_divisor: float = TAX_DIVISOR
    excluded_carriers: tuple[str, ...] = field(default=EXCLUDED_CARRIERS)
    live_statuses: tuple[str, ...] = field(default=LIVE_ORDER_STATUSES)

    def resolved(self) -> "ReportParams":
        """Return a copy whose ``as_of`` is a concrete date (today if unset)."""
        if self.as_of is not None:
            return self
        return replace(self, as_of=dt.date.today())

    @property
    def window_end(self) -> dt.date:
        """Last day of the reporting window (the day before ``as_of``)."""
        as_of = self.resolved().as_of
        return as_of - dt.timedelta(days=1)


def standard_params(**overrides) -> ReportParams:
    """Parameters of the standard run, ``as_of`` pinned to 2021-09-22."""
    return ReportParams(as_of=STANDARD_AS_OF, **overrides)
