"""Trend, ranking, price, item and approximate queries over sales and open order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientela.operators import baskets, items, prices, rankings, sketches, trends
from clientela.operators.purchases import buyer_profiles
from clientela.operators.summaries import summarize_sales
from clientela.queries.common import (
    AS_OF,
    load_orders,
    load_sales,
    open_store,
    select_output_columns,
)
from clientela.sources.store import Table

BUYER_SKETCHES_TABLE = Table("monthly_buyer_sketches")


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per customer, with prior-year and trailing 12-month figures."""
    return select_output_columns(
        trends.compute_monthly_revenue_trend(load_sales(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly revenue change by new, returning, lost, growing and shrinking customers."""
    return select_output_columns(
        trends.compute_revenue_bridge(load_sales(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers retained in each quarter after their first purchase."""
    return trends.compute_cohort_retention(load_sales(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Break down each customer's backlog by age."""
    return select_output_columns(
        trends.compute_backlog_aging(load_orders(spark, data_dir), as_of)
    )


def top_customers_by_year(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top customers of each year, with their share of its revenue."""
    return select_output_columns(
        rankings.get_top_customers_by_year(load_sales(spark, data_dir), count)
    )


def customer_abc_classes(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Assign customers to ABC classes by cumulative share of revenue."""
    return select_output_columns(
        rankings.assign_abc_classes(summarize_sales(load_sales(spark, data_dir, year)))
    )


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return select_output_columns(
        rankings.add_rfm_scores(buyer_profiles(load_sales(spark, data_dir), as_of))
    )


def unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """Find purchases priced far from the item's median, e.g. due to a missing decimal point."""
    return select_output_columns(
        prices.find_unit_price_outliers(load_sales(spark, data_dir), factor)
    )


def open_line_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open line prices with what the customer last paid for the item before ordering."""
    line_dfs = load_sales(spark, data_dir), load_orders(spark, data_dir)
    return select_output_columns(prices.compare_open_line_prices(*line_dfs))


def item_sales_and_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, returns and backlog per item."""
    line_dfs = load_sales(spark, data_dir), load_orders(spark, data_dir)
    return select_output_columns(items.summarize_item_sales_and_backlog(*line_dfs))


def reorder_intervals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute reorder intervals per customer and item, flagging overdue ones with no open order."""
    return items.compute_reorder_intervals(
        load_sales(spark, data_dir), load_orders(spark, data_dir), as_of
    )


def items_bought_together(
    spark: SparkSession, data_dir: str, min_support: int = 3
) -> DataFrame:
    """Find pairs of items that customers buy on the same day, for cross-selling."""
    return baskets.items_bought_together(load_sales(spark, data_dir), min_support)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch of each month's buyers, and estimate monthly and trailing-year buyers."""
    store = open_store(spark, output)
    with store.commit() as commit:
        commit.replace(
            BUYER_SKETCHES_TABLE,
            sketches.monthly_buyer_sketches(load_sales(spark, data_dir)),
        )
    return sketches.estimate_active_buyers(store.read(BUYER_SKETCHES_TABLE))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles per year, separately for purchases and returns."""
    return sketches.estimate_amount_quantiles(load_sales(spark, data_dir))


def approx_frequent_purchases(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find frequent customer-item pairs by share of all purchases, as standing-order candidates."""
    return sketches.estimate_frequent_purchases(load_sales(spark, data_dir), share)
