"""Exact money arithmetic.

Money lands as double holding two decimals. Every computation casts it to a
decimal first so sums and comparisons are exact to the cent; results are
turned back into double only when a report is emitted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(10, 4)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A double money value as an exact two-decimal value; NULL if it is no number or has over 16 digits before the point."""
    return _col(c).try_cast(MONEY)


def net_amount(total: str | Column = "total_amount", pct: str | Column = "discount_pct") -> Column:
    """Exact ``total x (1 - pct / 100)``; NULL if either is NULL, never clamped or rounded."""
    hundred = F.lit(Decimal("100")).cast(T.DecimalType(3, 0))
    return money(total) * (hundred - _col(pct).try_cast(PERCENT)) * F.lit(Decimal("0.01"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double ratio; NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
