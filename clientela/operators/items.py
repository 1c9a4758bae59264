"""Item-level sales, backlog and reorder metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.measures import safe_divide, total
from clientela.operators.purchases import (
    filter_dated_sales,
    purchases,
    filter_lines_with_item,
)
from clientela.plans.joins import union_by_name


def summarize_item_sales_and_backlog(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each item's most frequent description and its sales, return and backlog metrics.

    Grouping sets aggregate by customer (for the metrics) and by description in a single pass.
    """
    group_cols = ["item_code", "customer_code", "item_description"]
    lines = union_by_name(
        sales.select(*group_cols, "is_return", "quantity", "net_amount"),
        orders.select(*group_cols, "open_qty", "open_amount"),
    )
    is_return = F.col("is_return")
    measures = {
        "shipped_qty": F.when(~is_return, F.col("quantity")),
        "returned_qty": F.when(is_return, F.col("quantity")),
        "revenue": F.col("net_amount"),
        "open_qty": F.col("open_qty"),
        "backlog": F.col("open_amount"),
    }
    subtotals = (
        filter_lines_with_item(lines)
        .groupingSets(
            [["item_code", "customer_code"], ["item_code", "item_description"]],
            *group_cols,
        )
        .agg(
            F.count("*").alias("lines"),
            F.bool_or(~is_return).alias("buys"),
            F.bool_or(is_return.isNull()).alias("waits"),
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
        )
    )
    is_customer_group = F.col("customer_code").isNotNull()
    description = F.col("item_description")
    description_order = F.when(
        description != "", F.struct(-F.col("lines"), description)
    )
    totals = {name: total(name, is_customer_group) for name in measures}
    shipped_qty = totals["shipped_qty"]
    returned_qty = totals["returned_qty"]
    return subtotals.groupBy("item_code").agg(
        F.coalesce(F.min_by(description, description_order), F.lit("")).alias(
            "description"
        ),
        F.count_if(is_customer_group & F.col("buys")).alias("buyers"),
        shipped_qty.alias("shipped_qty"),
        returned_qty.alias("returned_qty"),
        F.when(shipped_qty > 0, safe_divide(returned_qty, shipped_qty)).alias(
            "return_rate"
        ),
        totals["revenue"].alias("revenue"),
        F.count_if(is_customer_group & F.col("waits")).alias("waiting_customers"),
        totals["open_qty"].alias("open_qty"),
        totals["backlog"].alias("backlog"),
    )


def compute_reorder_intervals(
    sales: DataFrame, orders: DataFrame, as_of: date, min_days: int = 3
) -> DataFrame:
    """Compute the median days between purchases per customer and item, and flag ``overdue`` ones.

    Only distinct purchase dates are collected per key, so the date range bounds the array size.
    """
    group_cols = ["customer_code", "item_code"]
    lines = union_by_name(
        filter_dated_sales(purchases(sales), as_of).select(*group_cols, "day"),
        orders.select(*group_cols, F.lit(True).alias("is_open")),
    )
    purchase_history = (
        filter_lines_with_item(lines)
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_set("day")).alias("days"),
            F.count("is_open").alias("on_order"),
        )
        .filter(F.size("days") >= max(min_days, 2))
    )
    days = F.col("days")
    gap_count = F.size("days") - 1
    end_dates = F.slice(days, 2, gap_count)
    start_dates = F.slice(days, 1, gap_count)
    gaps = F.sort_array(
        F.zip_with(end_dates, start_dates, lambda end, start: F.datediff(end, start))
    )
    is_due = F.datediff(F.lit(as_of), "last_purchase") > F.col("median_gap")
    return (
        purchase_history.select(
            *group_cols,
            F.size(days).cast("bigint").alias("purchase_days"),
            F.element_at(gaps, F.ceil(gap_count / 2).cast("int")).alias("median_gap"),
            F.array_max(days).alias("last_purchase"),
            "on_order",
        )
        .withColumn("overdue", is_due & (F.col("on_order") == 0))
        .drop("on_order")
    )
