"""Money measures shared by every report.

Revenue is units times price; profit is units times (price minus cost); the
margin is a ratio of sums, in percent.  The exact variants take prices as
decimal(18,2) before any arithmetic so that large sums do not drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(units: Column | str = "units_sold", price: Column | str = "unit_price") -> Column:
    return _c(units) * _c(price)


def profit(
    units: Column | str = "units_sold",
    price: Column | str = "unit_price",
    cost: Column | str = "unit_cost",
) -> Column:
    return _c(units) * (_c(price) - _c(cost))


def margin_percent(total_profit: Column | str, total_revenue: Column | str) -> Column:
    """(profit / revenue) * 100; NULL when revenue is 0 or NULL, never an error."""
    return F.try_divide(_c(total_profit), _c(total_revenue)) * F.lit(100)


def exact_money(c: Column | str) -> Column:
    """A price or cost as an exact decimal with two places."""
    return _c(c).cast(MONEY)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end (end - start); NULL if either is NULL."""
    return F.datediff(_c(end), _c(start))
