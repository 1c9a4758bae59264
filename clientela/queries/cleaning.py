"""Individual cleansing steps and data quality reports for the raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.jobs import publish
from clientela.operators import cleansing, quality
from clientela.queries.common import (
    THIS_YEAR,
    load_contacts,
    load_orders,
    load_sales,
    open_store,
    select_output_columns,
)
from clientela.sources.tables import ORDER_ROWS, SHIPMENT_ROWS

LINE_COLUMNS = ["row_id", "year", "customer_code", "customer_name"]
ITEM_COLUMNS = ["item_code", "item_description"]


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and labels of each order row as normalized text."""
    df = cleansing.parse_orders(ORDER_ROWS.read(spark, data_dir))
    return df.select(
        "row_id", "customer_code", "order_no", "customer_name", *ITEM_COLUMNS
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shipment row's quantity and amount from numbers or Italian-format text."""
    df = cleansing.parse_shipments(SHIPMENT_ROWS.read(spark, data_dir))
    return select_output_columns(df, "row_id", "quantity", "amount")


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shipment row's date from a date cell, an Excel serial number or text."""
    df = cleansing.parse_shipments(SHIPMENT_ROWS.read(spark, data_dir))
    return df.select("row_id", "shipped_at")


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's booking year and its source (the year cell or the date)."""
    df = cleansing.parse_orders(ORDER_ROWS.read(spark, data_dir))
    return df.select("row_id", "year", "year_source")


def filter_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment rows that have a customer code."""
    df = cleansing.parse_shipments(SHIPMENT_ROWS.read(spark, data_dir))
    return cleansing.filter_rows_with_customer(df).select("row_id", "customer_code")


def filter_open_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows that are not fully delivered, with or without a customer code."""
    df = cleansing.filter_open_orders(
        cleansing.parse_orders(ORDER_ROWS.read(spark, data_dir))
    )
    return select_output_columns(
        df, "row_id", "customer_code", "open_qty", "open_amount"
    )


def filter_year(
    spark: SparkSession, data_dir: str, year: int | None = THIS_YEAR
) -> DataFrame:
    """Return the sales lines booked in the given year."""
    return select_output_columns(
        load_sales(spark, data_dir, year), *LINE_COLUMNS, "net_amount"
    )


def sign_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment row's net amount, negating the amount for returns."""
    df = cleansing.sign_returns(
        cleansing.parse_shipments(SHIPMENT_ROWS.read(spark, data_dir))
    )
    return select_output_columns(df, "row_id", "is_return", "amount", "net_amount")


def label_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item label of each open order line."""
    labelled_df = cleansing.label_items(load_orders(spark, data_dir))
    return labelled_df.select("row_id", "customer_code", "label")


def clean_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed sales lines partitioned by year, and read them back."""
    store = open_store(spark, output)
    publish.write_sales_lines(SHIPMENT_ROWS.read(spark, data_dir), store)
    lines_df = store.read(publish.SALES_LINES)
    return select_output_columns(
        lines_df, *LINE_COLUMNS, "is_return", "amount", "net_amount", "shipped_at"
    )


def clean_open_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the typed open order lines partitioned by year, and read them back."""
    store = open_store(spark, output)
    publish.write_open_lines(ORDER_ROWS.read(spark, data_dir), store)
    lines_df = store.read(publish.OPEN_LINES)
    return select_output_columns(
        lines_df,
        *LINE_COLUMNS,
        "order_no",
        "open_qty",
        "open_amount",
        *ITEM_COLUMNS,
        "created_at"
    )


def quarantine_bad_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows with cells that cleansing drops, zeroes or distorts, and list those cells."""
    store = open_store(spark, output)
    raw_dfs = SHIPMENT_ROWS.read(spark, data_dir), ORDER_ROWS.read(spark, data_dir)
    publish.quarantine_bad_rows(*raw_dfs, store)
    return store.read(publish.BAD_ROWS).select("source", "row_id", F.inline("problems"))


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales lines from overlapping exports, and how much they inflate revenue."""
    return select_output_columns(
        quality.find_duplicate_sales_lines(load_sales(spark, data_dir))
    )


def year_date_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue and backlog by booking year with the calendar year of the line dates."""
    line_dfs = load_sales(spark, data_dir), load_orders(spark, data_dir)
    return select_output_columns(quality.reconcile_booking_years(*line_dfs))


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with more than one name, counting each name's occurrences per export."""
    loaders = load_contacts, load_sales, load_orders
    return quality.find_name_conflicts(*(load(spark, data_dir) for load in loaders))
