"""Availability metrics, always ratios of sums and never means of rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_percent(total: Column | str, errors: Column | str) -> Column:
    """(total - errors) / total x 100, unclamped; null when total is 0 or null.

    The division comes before the scaling, as stored facts have it.
    """
    t = F.col(total) if isinstance(total, str) else total
    e = F.col(errors) if isinstance(errors, str) else errors
    # Corrupt counters can leave the 64-bit range; doubles then stand in for them.
    good = F.coalesce(F.try_subtract(t, e).cast("double"), t.cast("double") - e.cast("double"))
    return F.try_divide(good, t) * F.lit(100)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole x 100; null when whole is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p, w) * F.lit(100)


def share_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a fraction; null when whole is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w)
