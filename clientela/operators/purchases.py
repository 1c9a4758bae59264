"""Sales line filters and aggregations shared by downstream analyses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def purchases(sales: DataFrame) -> DataFrame:
    """Filter out returns from the sales lines."""
    return sales.filter(~F.col("is_return"))


def filter_lines_with_item(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-empty item code."""
    return lines.filter(F.col("item_code") != "")


def filter_dated_sales(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Add ``day`` and keep the sales lines that have a date, earlier than ``before`` if given."""
    day = F.col("day")
    lines = sales.withColumn("day", F.col("shipped_at").cast("date"))
    return lines.filter(day.isNotNull() if before is None else day < before)


def purchase_day() -> Column:
    """Return the purchase date, or null for returns and undated lines."""
    return F.when(~F.col("is_return"), F.col("shipped_at").cast("date"))


def month_number(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for arithmetic and range windows."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def aggregate_customer_days(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Aggregate ``revenue`` per customer and ``day``.

    ``bought_on`` equals ``day`` if the customer made a purchase that day, and is null otherwise.
    """
    return (
        filter_dated_sales(sales, before)
        .groupBy("customer_code", "day")
        .agg(
            F.sum("net_amount").alias("revenue"),
            F.max(purchase_day()).alias("bought_on"),
        )
    )


def buyer_profiles(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``purchase_days`` and ``revenue`` per buyer before ``as_of``."""
    return (
        aggregate_customer_days(sales, as_of)
        .groupBy("customer_code")
        .agg(
            F.datediff(F.lit(as_of), F.max("bought_on")).alias("recency_days"),
            F.count("bought_on").alias("purchase_days"),
            F.sum("revenue").alias("revenue"),
        )
        .filter(F.col("purchase_days") > 0)
    )
