"""Price arithmetic that preserves all nine decimal places.

When a decimal result would exceed a precision of 38, Spark silently reduces the scale to preserve the
integer part. Subtracting two prices directly gives a scale of 8, and multiplying a price by a count gives 6.
These helpers cast the operands to a lower precision first.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.schemas import PRICE_TYPE


def divide(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded once, half away from zero, or null if the count is 0."""
    return F.try_divide(total, count.cast("decimal(20,0)")).cast(PRICE_TYPE)


def mean(price: Column) -> Column:
    """Aggregate non-null prices to their mean. Avoids ``avg``, which rounds twice: to scale 13, then to 9."""
    return divide(F.try_sum(price), F.count(price))


def float_mean(price: Column) -> Column:
    """Aggregate prices to their mean as a double. The sum is exact, so the result is independent of row order."""
    return F.try_divide(F.try_sum(price).cast("double"), F.count(price))


def multiply(price: Column, count: Column) -> Column:
    """Return ``price * count``, exact for prices below 10^16 and rounded to six decimal places otherwise."""
    exact_product = price.try_cast("decimal(25,9)") * count.try_cast("decimal(12,0)")
    return F.coalesce(exact_product, F.try_multiply(price, count).try_cast(PRICE_TYPE))


def subtract(left: Column, right: Column) -> Column:
    """Return the exact difference ``left - right``, or null if it overflows the price type."""
    return subtract_all(left, right)


def subtract_all(total: Column, *amounts: Column) -> Column:
    """Subtract all ``amounts`` from ``total``. Exact for any price; null if the result overflows the price type."""

    def subtract_with(transform: Callable[[Column], Column]) -> Column:
        return reduce(operator.sub, map(transform, (total, *amounts)))

    direct_result = subtract_with(
        lambda price: price.try_cast(f"decimal({38 - len(amounts)},9)")
    )
    # Near maximum precision, no decimal type has room for a carry. Fall back to computing the integer and
    # fractional parts separately and concatenating them as strings.
    frac_diff = subtract_with(lambda price: F.pmod(price, F.lit(1)))
    int_part = subtract_with(F.floor) + F.floor(frac_diff)
    frac_part = F.pmod(frac_diff, F.lit(1))
    needs_borrow = (int_part < 0) & (frac_part > 0)
    int_str = F.when(
        needs_borrow, F.concat(F.lit("-"), (-int_part - 1).cast("string"))
    ).otherwise(int_part.cast("string"))
    frac_str = (
        F.when(needs_borrow, 2 - frac_part)
        .otherwise(1 + frac_part)
        .cast("string")
        .substr(2, 10)
    )
    return F.coalesce(direct_result, F.concat(int_str, frac_str).try_cast(PRICE_TYPE))
