"""Decimal formatting for dashboards and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthline.functions import ColumnOrName, as_column


def format_decimal(value: ColumnOrName, places: int, plus: str = "") -> Column:
    """Format a decimal, rounding half away from zero. Negatives rounded to zero keep their sign."""
    value = as_column(value)
    sign = F.when(value < 0, "-").otherwise(plus)
    return F.concat(sign, F.round(F.abs(value), places).cast("string"))


def dollar_text(value: ColumnOrName, places: int = 2) -> Column:
    """Format a dollar amount, such as ``$101.50`` or ``$-0.2500``."""
    return F.concat(F.lit("$"), format_decimal(value, places))


def imbalance_text(value: ColumnOrName = "imbalance") -> Column:
    """Format an imbalance with an explicit sign and three decimal places."""
    return format_decimal(value, 3, plus="+")
