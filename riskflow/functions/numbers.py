"""Numeric helpers that safely handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(name: str) -> Column:
    """Check that the column is not null, NaN or infinite. Never returns null; supports Parquet predicate pushdown."""
    value = F.col(name)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(name), F.col(name))


def finite_sum(name: str, where: Column | None = None) -> Column:
    """Sum the finite values, optionally filtered by ``where``. Returns 0 if there are none."""
    values = (
        finite_or_null(name) if where is None else F.when(where, finite_or_null(name))
    )
    return coalesce_zero(F.sum(values))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 when the denominator is 0. All quality metrics follow this convention."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down, towards negative infinity, to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))
