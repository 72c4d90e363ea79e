"""Predicates and defaults for numeric columns that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never null."""
    return _all_between(names, -math.inf)


def is_positive(*names: str) -> Column:
    """Check that all the columns are finite and greater than 0. Never null."""
    return _all_between(names, 0)


def _all_between(names: tuple[str, ...], lower_bound: float) -> Column:
    # Spark orders NaN above infinity, so plain comparisons are sufficient and allow Parquet predicate pushdown.
    condition = F.lit(True)
    for column in map(F.col, names):
        condition &= column.isNotNull() & (column > lower_bound) & (column < math.inf)
    return condition


def zero_if_missing(name: str) -> Column:
    """Return the column as a double, replacing null and NaN with 0."""
    return F.coalesce(F.nanvl(name, F.lit(0.0)), F.lit(0.0))


def null_unless_finite(name: str) -> Column:
    """Return the column as a double, replacing NaN and infinities with null."""
    return F.when(is_finite(name), F.col(name).cast("double"))


def has_distinct_values(name: str) -> Column:
    """Return an aggregate that checks whether the column has at least two distinct values.

    Variance is unreliable for this, since merging partial variances of equal values introduces rounding error.
    """
    return F.min(name) < F.max(name)


def deviation(name: str) -> Column:
    """Return an aggregate for the sample standard deviation, which is exactly 0 unless the column varies."""
    return F.when(has_distinct_values(name), F.stddev_samp(name)).otherwise(0.0)


def log_bucket(name: str) -> Column:
    """Return the log-scale bucket index of a positive value. Buckets are ascending and about 1% wide."""
    return F.floor(F.log2(name) * 64)
