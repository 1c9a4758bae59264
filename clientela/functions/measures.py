"""Aggregate and ratio expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The result type of summing amounts. Re-aggregated sums are cast back to it to keep schemas stable.
TOTAL_TYPE = "decimal(34,6)"


def first_non_empty_name(order_by: Column) -> Column:
    """Return the group's first non-empty ``customer_name`` by ``order_by``, or ``''`` if none.

    Rows where ``order_by`` is null are skipped.
    """
    name = F.col("customer_name")
    return F.coalesce(F.min_by(name, F.when(name != "", order_by)), F.lit(""))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
