"""Business rules of the marketplace reports as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.config import (
    EXEMPT_VOUCHER_PREFIX,
    INVALID_ORDER_STATUS,
    LIVE_ORDER_STATUSES,
)
from tradelens.functions.money import zero_if_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_counted_order(is_bi_excluded: Column | str = "is_bi_excluded") -> Column:
    """Orders and GMV count only when ``is_bi_excluded = 0``; a null flag fails."""
    return F.coalesce(_col(is_bi_excluded) == 0, F.lit(False))


def is_qualifying_ad(
    is_ads_active: Column | str = "is_ads_active",
    has_performance: Column | str = "has_performance",
) -> Column:
    """An ad row earns revenue when it is active or has performance (null is not 1)."""
    return F.coalesce(_col(is_ads_active) == 1, F.lit(False)) | F.coalesce(
        _col(has_performance) == 1, F.lit(False)
    )


def is_exempt_voucher(code: Column | str) -> Column:
    """Codes starting with the exempt prefix (case-sensitive, untrimmed); null is not."""
    return F.coalesce(_col(code).startswith(EXEMPT_VOUCHER_PREFIX), F.lit(False))


def platform_share(code: Column | str, pv_amount: Column | str, sv_amount: Column | str) -> Column:
    """Platform-funded part of a voucher or coin amount under the voucher-code rule.

    An exempt code leaves only the shop-voucher part; any other code, or none,
    counts both parts. Null amounts count as 0. The result is exact.
    """
    sv = zero_if_null(sv_amount)
    return F.when(is_exempt_voucher(code), sv).otherwise(zero_if_null(pv_amount) + sv)


def pickup_flag(
    ever_picked_up: Column | str,
    ever_scheduled: Column | str,
    ever_failed: Column | str,
    status: Column | str,
    live_statuses: Sequence[str] = LIVE_ORDER_STATUSES,
) -> Column:
    """1 when an order counts as picked up for logistics cost, else 0.

    Picked up wins; otherwise scheduled, never failed and a status that is
    present and not invalid; otherwise a live order status; otherwise 0.
    """
    status = _col(status)
    return (
        F.when(_col(ever_picked_up), F.lit(1))
        .when(
            _col(ever_scheduled)
            & ~_col(ever_failed)
            & status.isNotNull()
            & (status != F.lit(INVALID_ORDER_STATUS)),
            F.lit(1),
        )
        .when(status.isin(*live_statuses), F.lit(1))
        .otherwise(F.lit(0))
    )


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and others stay)."""
    return F.btrim(_col(c), F.lit(" "))


def carrier_is_subsidised(carrier: Column | str, excluded: Sequence[str]) -> Column:
    """The shipping channel is present and not one of the excluded channels.

    Compared exactly after stripping spaces, so case, tabs, inner spaces and
    decomposed Unicode make a name differ from the excluded spellings.
    """
    stripped = strip_spaces(carrier)
    return F.coalesce(stripped.isNotNull() & ~stripped.isin(*excluded), F.lit(False))


def numeric_id(text: Column | str) -> Column:
    """Integer value of an id made only of ASCII digits (leading zeros allowed), else null."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))
