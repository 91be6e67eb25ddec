"""Replacements for built-in aggregates that round twice or mishandle constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from depthline.functions import ColumnOrName


def rounded_mean(value: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Return the exact decimal mean, rounded once. ``avg`` first rounds to four extra places."""
    return (F.sum(value) / F.count(value)).cast(decimal_type)


def unrounded_mean(value: ColumnOrName) -> Column:
    """Return the exact decimal sum divided by the count, as a double."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check for multiple distinct values. Variance can exceed 0 from rounding error alone."""
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation, or null if either column is constant."""
    scale = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), scale),
    )


def slope(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    ols_slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return F.when(
        has_multiple_values(x), F.when(has_multiple_values(y), ols_slope).otherwise(0.0)
    )
