"""Numeric measures computed in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from start to end (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def half_up_pct(numerator: Column, denominator: Column, out_type: str = "decimal(5,2)") -> Column:
    """numerator * 100 / denominator, rounded half up to 2 places.

    Multiplying before dividing keeps the decimal exact (29 of 32 gives
    90.63).  NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast("decimal(20,0)") * F.lit(100)
    den = denominator.cast("decimal(20,0)")
    return F.when(den != 0, F.round(num / den, 2)).cast(out_type)


def scrap_rate(scrap: Column | str, produced: Column | str) -> Column:
    """qte_rebut * 100 / qte_produite to 2 places; NULL unless produced > 0."""
    s, p = _col(scrap), _col(produced)
    return F.when(p > 0, F.round(s.cast("decimal(20,0)") * F.lit(100) / p.cast("decimal(20,0)"), 2)).cast(
        "decimal(18,2)"
    )
