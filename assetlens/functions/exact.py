"""Exact decimal arithmetic for money and hours.

Summing doubles gives results that depend on the order rows arrive in, so a
sum rounded to 1 or 2 places can flip between runs and partitionings. Money and
hour columns are therefore cast to a wide decimal before they are summed or
averaged, rounded half up, and only then turned back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any stored double with up to ten decimals.
EXACT = "decimal(38,10)"


def exact(c: Column) -> Column:
    return c.cast(EXACT)


def half_up(c: Column, places: int) -> Column:
    """Round a decimal half up (away from zero) and return a double."""
    return F.round(c, places).cast("double")


def exact_sum(c: Column, places: int) -> Column:
    return half_up(F.sum(exact(c)), places)


def exact_avg(c: Column, places: int) -> Column:
    return half_up(F.avg(exact(c)), places)


def rate_pct(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """``round(numerator * 100 / denominator, places)``; NULL when the denominator is 0."""
    num = numerator.cast("decimal(20,0)") * F.lit(100)
    return half_up(num / F.nullif(denominator, F.lit(0)).cast("decimal(20,0)"), places)
