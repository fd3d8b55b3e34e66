"""Exact decimal money arithmetic.

Revenue is summed as exact decimals and rounded half up once, at the end,
so no intermediate float rounding enters a reported amount.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity="quantity", unit_price="unit_price", discount="discount_percent") -> Column:
    """quantity * unit_price * (1 - discount / 100), exact (decimal(32,8))."""
    return _col(quantity) * _col(unit_price) * (F.lit(Decimal(1)) - _col(discount) / F.lit(100))


def money(c, precision: int = 15, scale: int = 2) -> Column:
    """Round half up to ``scale`` places and cast to the reported decimal type."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def wide(c) -> Column:
    """Fix a decimal sum at 16 integer and 8 fractional digits before dividing,
    so Spark's decimal division keeps at least 14 fractional digits."""
    return _col(c).cast("decimal(24,8)")


def ratio_money(numerator, denominator, precision: int = 10, scale: int = 2) -> Column:
    """numerator / denominator rounded half up; NULL when the denominator is 0 or NULL."""
    return money(F.try_divide(wide(numerator), _col(denominator)), precision, scale)


def pct(numerator, denominator, precision: int = 5, scale: int = 2) -> Column:
    """100 * numerator / denominator rounded half up; NULL on a zero base."""
    return money(F.try_divide(wide(numerator), wide(denominator)) * F.lit(100), precision, scale)
