"""Forecast monthly shipment counts per item for the next twelve months as level times seasonality.

The level is an exponentially weighted mean of the item's yearly counts, using the discount factor
that performs best in a backtest on the latest year. Seasonality is the item's share of purchases in
each month, shrunk towards the share across all items when the item has few purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.measures import total
from clientela.operators.purchases import (
    filter_dated_sales,
    month_number,
    purchases,
    filter_lines_with_item,
)
from clientela.plans.staging import stage

MONTHS = 12
# Candidate weights for a year relative to the next. The first is used if history is too short.
DISCOUNT_FACTORS = (0.7, 0.3, 0.5, 0.85, 0.95)
# Strength of the global seasonality prior, as a pseudo-count of the item's own purchases.
SEASON_PRIOR = 600


def forecast_demand(sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast twelve months from ``cutoff``, the first of a month, for each item bought before it.

    ``forecast`` uses only earlier sales. ``actual`` and ``year_before`` are included for comparison.
    """
    if cutoff.day != 1:
        raise ValueError("the cut-off must be the first day of a month")
    item_histories = stage(_build_item_histories(sales, cutoff))
    discount_index, global_shares = _fit_parameters(item_histories)

    step = F.col("step")
    seasonal_share = (
        F.col("past")[step] + F.lit(global_shares)[step] * SEASON_PRIOR
    ) / (F.col("purchases") + SEASON_PRIOR)
    return item_histories.select(
        "*", F.posexplode("actuals").alias("step", "actual")
    ).select(
        "item_code",
        F.add_months(F.lit(cutoff), step).alias("month"),
        "actual",
        F.col("last_year")[step].alias("year_before"),
        (F.col("levels")[discount_index] * seasonal_share).alias("forecast"),
    )


def _build_item_histories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate sales to one row per item. ``age`` is 0 for the forecast year, 1 for the prior year."""
    month_offset = month_number("day") - month_number(F.lit(cutoff))
    step = F.col("step")
    age = F.col("age")
    count = F.col("count")
    monthly_counts = (
        filter_lines_with_item(filter_dated_sales(purchases(sales)))
        .groupBy("item_code", month_offset.alias("offset"))
        .count()
        .withColumn("step", F.pmod("offset", F.lit(MONTHS)))
        .withColumn("age", -F.floor(F.col("offset") / MONTHS))
    )

    def sum_by_month(condition: Column) -> Column:
        return F.array(
            *(total(count, condition & (step == month)) for month in range(MONTHS))
        )

    def estimate_level(discount: float, holdout_years: int) -> Column:
        """Return the discounted yearly mean from the item's first year, excluding holdout years."""
        weighted_sum = total(
            count * F.pow(discount, age - holdout_years - 1), age > holdout_years
        )
        total_weight = (1 - F.pow(discount, F.max(age) - holdout_years)) / (
            1 - discount
        )
        return F.try_divide(weighted_sum, total_weight)

    return (
        monthly_counts.groupBy("item_code")
        .agg(
            total(count, age > 0).alias("purchases"),
            total(count, age == 1).alias("last_year_purchases"),
            sum_by_month(age > 0).alias("past"),
            sum_by_month(age == 1).alias("last_year"),
            sum_by_month(age == 0).alias("actuals"),
            F.array(
                *(estimate_level(discount, 0) for discount in DISCOUNT_FACTORS)
            ).alias("levels"),
            F.array(
                *(estimate_level(discount, 1) for discount in DISCOUNT_FACTORS)
            ).alias("backtests"),
        )
        .filter(F.col("purchases") > 0)
    )


def _fit_parameters(item_histories: DataFrame) -> tuple[int, list[float]]:
    """Return the index of the best of ``DISCOUNT_FACTORS`` and each month's share across all items."""
    indices = range(len(DISCOUNT_FACTORS))
    residuals = (
        F.col("backtests")[index] - F.col("last_year_purchases") for index in indices
    )
    squared_errors, counts = item_histories.agg(
        F.array(*(total(residual * residual) for residual in residuals)),
        F.array(*(total(F.col("past")[month]) + 1 for month in range(MONTHS))),
    ).first()
    return min(indices, key=squared_errors.__getitem__), [
        count / sum(counts) for count in counts
    ]
