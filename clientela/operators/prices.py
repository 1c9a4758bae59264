"""Unit price calculation, outlier detection and comparison with past purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.purchases import purchases, filter_lines_with_item
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.ordering import compute_lower_medians, add_running_maxima
from clientela.plans.staging import stage

CUSTOMER_ITEM_KEY = ["customer_code", "item_code"]


def compute_unit_prices(lines: DataFrame, qty_col: str, amount_col: str) -> DataFrame:
    """Keep lines with an item code and a positive quantity and amount, and add ``unit_price``."""
    unit_price = F.round(F.try_divide(amount_col, qty_col), 4)
    valid = filter_lines_with_item(lines).filter(
        (F.col(qty_col) > 0) & (F.col(amount_col) > 0)
    )
    return valid.withColumn("unit_price", unit_price)


def find_unit_price_outliers(
    sales: DataFrame, factor: int = 5, min_purchases: int = 5
) -> DataFrame:
    """Find purchases priced more than ``factor`` times above or below their item's exact median."""
    lines = compute_unit_prices(purchases(sales), "quantity", "amount")
    lines = stage(lines.select("row_id", *CUSTOMER_ITEM_KEY, "unit_price"))
    median_prices = (
        compute_lower_medians(lines, ["item_code"], "unit_price")
        .filter(F.col("size") >= min_purchases)
        .select("item_code", F.col("median").alias("median_price"))
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    is_outlier = (price > median * factor) | (median > price * factor)
    return lookup_join(lines, median_prices, ["item_code"]).filter(is_outlier)


def compare_open_line_prices(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each priced open line with what the customer last paid for the item as of order time.

    This is an as-of join: purchases and open lines are unioned and ordered by time per customer
    and item, then the latest purchase is forward-filled. This avoids joining each line to every
    earlier purchase.
    """
    open_lines = stage(
        compute_unit_prices(orders, "open_qty", "open_amount")
        .select(
            "row_id",
            *CUSTOMER_ITEM_KEY,
            "unit_price",
            F.col("created_at").alias("moment"),
        )
        .dropna(subset="moment")
    )
    purchase_lines = compute_unit_prices(purchases(sales), "quantity", "amount").dropna(
        subset="shipped_at"
    )
    price_history = (
        lookup_join(
            purchase_lines,
            open_lines.select(*CUSTOMER_ITEM_KEY).distinct(),
            CUSTOMER_ITEM_KEY,
            "left_semi",
        )
        .groupBy(*CUSTOMER_ITEM_KEY, F.col("shipped_at").alias("moment"))
        .agg(F.max(F.struct("shipped_at", "row_id", "unit_price")).alias("sale"))
    )
    # Purchases have a null row_id here, so they sort before open lines with the same timestamp.
    sort_order = ["moment", F.col("row_id").asc_nulls_first()]
    matched = add_running_maxima(
        union_by_name(open_lines, price_history),
        CUSTOMER_ITEM_KEY,
        sort_order,
        last=F.col("sale"),
    )
    last_sale = F.col("last")
    return matched.filter(F.col("sale").isNull()).select(
        "row_id",
        *CUSTOMER_ITEM_KEY,
        F.col("unit_price").alias("order_price"),
        last_sale["row_id"].alias("sale_row_id"),
        last_sale["unit_price"].alias("last_price"),
        (F.col("unit_price") - last_sale["unit_price"]).alias("price_change"),
    )
