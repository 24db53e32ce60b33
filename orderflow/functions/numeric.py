"""Exact arithmetic for money and percentages.

Summing doubles gives results that depend on the order of addition, and so on
partitioning.  Money is therefore summed as a decimal (exact for amounts with up
to six decimal places) and turned back into a double once.  Percentages are
rounded half up with integer arithmetic, never through a binary fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed at this decimal type: 18 integer digits, 6 decimal places.
MONEY_TYPE = "decimal(24,6)"
MONEY_SCALE = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum_exact(c: str | Column) -> Column:
    """Exact decimal sum of a money column (an aggregate)."""
    return F.sum(_col(c).cast(MONEY_TYPE))


def money_sum(c: str | Column) -> Column:
    """Sum of a money column as a double, independent of addition order."""
    return money_sum_exact(c).cast("double")


def money_avg(c: str | Column) -> Column:
    """Mean of a money column: the exact sum divided by the count of non-NULL values."""
    return money_sum(c) / F.count(_col(c)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Plain mean of a money-valued double column with an exact decimal sum (an aggregate)."""
    return money_avg(c)


def mean_of_doubles(c: str | Column) -> Column:
    """Plain mean of an arbitrary double column, independent of addition order.

    Values are summed as decimals with 18 places (error far below one unit in
    the last place of the double result), then divided once.
    """
    col = _col(c)
    return F.sum(col.cast("decimal(38,18)")).cast("double") / F.count(col).cast("double")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole decimals (no rounded quotient)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def pct_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half up to ``places``; NULL when ``den`` is 0 or NULL.

    Both arguments are non-negative counts; the rounding is done in integers.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = _floor_div(n * F.lit(200 * scale) + d, d * F.lit(2))
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def round_ratio_half_up(num_exact: Column, den: Column, places: int = 2) -> Column:
    """``num_exact / den`` rounded half up to ``places``.

    ``num_exact`` is a non-negative decimal with ``MONEY_SCALE`` places (an exact
    money sum) and ``den`` a positive count.  The result is exact.
    """
    scale = 10 ** places
    unit = 10 ** MONEY_SCALE
    n = (num_exact * F.lit(unit)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)") * F.lit(unit)
    q = _floor_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(den > 0, q.cast("double") / F.lit(float(scale)))


def round_money_half_up(num_exact: Column, places: int = 2) -> Column:
    """An exact decimal rounded half up to ``places``, as a double."""
    return F.round(num_exact, places).cast("double")
