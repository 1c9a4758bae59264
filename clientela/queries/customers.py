"""Sales and backlog per customer, for a single year or all years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.jobs import publish
from clientela.operators import audience, reports, summaries, years
from clientela.plans.ordering import number_rows
from clientela.queries.common import (
    LAST_YEAR,
    THIS_YEAR,
    load_orders,
    load_records,
    load_sales,
    open_store,
    select_output_columns,
    union_stored_results,
)
from clientela.sources.tables import RECORD_TABLES

SALES_COLUMNS = publish.RESULT_COLUMNS["sales"]
BACKLOG_COLUMNS = publish.RESULT_COLUMNS["backlog"]


def first_nonempty_name(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each customer's first non-empty name in the sales lines."""
    names_df = summaries.get_customer_names(load_sales(spark, data_dir, year))
    return names_df.select("customer_code", "customer_name")


def sales_by_customer(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each customer's sales net of returns and last purchase date, ranked by revenue."""
    summary_df = summaries.summarize_sales(load_sales(spark, data_dir, year))
    ranked_df = summaries.ranked(summary_df, "revenue")
    return select_output_columns(ranked_df, "position", *SALES_COLUMNS, "first_row_id")


def backlog_by_customer(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each customer's backlog, open order count and items, ranked by backlog."""
    summary_df = summaries.summarize_backlog(load_orders(spark, data_dir, year))
    return select_output_columns(
        summaries.ranked(summary_df, "backlog"), "position", *BACKLOG_COLUMNS
    )


def sort_by_revenue(
    spark: SparkSession, data_dir: str, year: int | None = THIS_YEAR
) -> DataFrame:
    """Rank the given year's customers by revenue."""
    return _rank_customers(
        summaries.summarize_sales(load_sales(spark, data_dir, year)), "revenue"
    )


def sort_by_backlog(
    spark: SparkSession, data_dir: str, year: int | None = THIS_YEAR
) -> DataFrame:
    """Rank the given year's customers by backlog."""
    return _rank_customers(
        summaries.compute_backlog_measures(load_orders(spark, data_dir, year)),
        "backlog",
    )


def _rank_customers(summary_df: DataFrame, measure: str) -> DataFrame:
    ranked_df = summaries.ranked(
        summary_df.select("customer_code", measure, "first_row_id"), measure
    )
    return select_output_columns(ranked_df, "position", "customer_code", measure)


def sales_totals(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the number of customers with sales and their total revenue."""
    summary_df = summaries.summarize_sales(load_sales(spark, data_dir, year))
    return select_output_columns(summaries.compute_grand_total(summary_df, "revenue"))


def backlog_totals(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the number of customers with open orders and their total backlog."""
    summary_df = summaries.compute_backlog_measures(load_orders(spark, data_dir, year))
    return select_output_columns(summaries.compute_grand_total(summary_df, "backlog"))


def sales_report(
    spark: SparkSession, data_dir: str, year: int | None = THIS_YEAR
) -> DataFrame:
    """Return the year's sorted sales summary in Italian number, euro and date formats."""
    return reports.format_sales_report(
        summaries.summarize_sales(load_sales(spark, data_dir, year))
    )


def backlog_report(
    spark: SparkSession, data_dir: str, year: int | None = THIS_YEAR
) -> DataFrame:
    """Return the year's sorted backlog summary in Italian formats, with an item preview."""
    return reports.format_backlog_report(
        summaries.summarize_backlog(load_orders(spark, data_dir, year))
    )


def items_by_customer(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return all backlog items for each customer, in order of first appearance."""
    return summaries.get_backlog_items(load_orders(spark, data_dir, year))


def item_preview(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each customer's first three backlog items as a single string."""
    return summaries.build_item_previews(load_orders(spark, data_dir, year))


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years available for filtering, newest first."""
    years_df = years.get_available_years(
        load_sales(spark, data_dir), load_orders(spark, data_dir)
    )
    return number_rows(years_df, [F.desc("year")]).select(
        "year", F.col("position").cast("int")
    )


def summaries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and backlog measures per customer, for each year and across all years."""
    line_dfs = load_sales(spark, data_dir), load_orders(spark, data_dir)
    return select_output_columns(years.summarize_by_year(*line_dfs))


def totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts, revenue, backlog and mailing list size, per year and overall."""
    return select_output_columns(
        years.compute_totals_by_year(load_records(spark, data_dir))
    )


def totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals in Italian formats: overall first, then by descending year."""
    return reports.format_totals_report(
        years.compute_totals_by_year(load_records(spark, data_dir))
    )


def customer_overview(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Join contacts, purchases, returns and backlog into one record per customer."""
    return select_output_columns(
        audience.customer_overview(load_records(spark, data_dir, year))
    )


def run_counts(
    spark: SparkSession,
    data_dir: str,
    year: int | None = THIS_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write and return a run's audit table, with the row count of each pipeline stage."""
    store = open_store(spark, output)
    publish.audit_run(load_records(spark, data_dir), store, year)
    return store.read(publish.RUN_COUNTS)


def publish_customer_activity(
    spark: SparkSession,
    data_dir: str,
    year: int | None = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Publish years, sales, backlog and mailing list together, and return them as one table."""
    store = open_store(spark, output)
    input_paths = publish.InputPaths(
        *(table.location(data_dir) for table in RECORD_TABLES)
    )
    publish.publish_activity(input_paths, store, year)
    return union_stored_results(store, publish.RESULT_TABLES)
