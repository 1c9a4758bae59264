"""List the available years and compute results for all year filters at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.measures import total
from clientela.operators import summaries
from clientela.operators.cleansing import Records
from clientela.operators.directory import get_usable_addresses
from clientela.operators.mailing import mailing_list
from clientela.plans.joins import union_by_name

ALL_YEARS = "all"
NO_YEAR = "none"


def year_label(year: Column) -> Column:
    """Cast a year to string, mapping null to ``none`` so that it can be part of a key."""
    return F.coalesce(year.cast("string"), F.lit(NO_YEAR))


def get_available_years(sales: DataFrame, orders: DataFrame, *by: str) -> DataFrame:
    """Return the distinct years that have a sales line or an open order line."""
    years = union_by_name(sales.select(*by, "year"), orders.select(*by, "year"))
    return years.filter(F.col("year").isNotNull()).distinct()


def explode_year_filters(df: DataFrame) -> DataFrame:
    """Emit each row once per matching ``year_filter``: ``all``, plus its year if not null."""
    filters = F.array(F.lit(ALL_YEARS), F.col("year").cast("string"))
    return df.withColumn("year_filter", F.explode(filters)).dropna(subset="year_filter")


def summarize_by_year(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize sales and backlog per ``year_filter`` and customer; a missing side is null."""
    by = ["year_filter"]
    yearly_sales = summaries.summarize_sales(sales, ["year"])
    sales_summary = summaries.combine_sales_summaries(
        explode_year_filters(yearly_sales), by
    )
    partials = explode_year_filters(
        summaries.compute_backlog_partials(orders, ["year"])
    )
    backlog_summary = summaries.combine_backlog_partials(partials, by, F.count_distinct)
    keys = [*by, "customer_code"]
    name = F.col("customer_name")
    return sales_summary.select(
        *keys, name.alias("sales_name"), "line_count", "revenue", "last_shipped_at"
    ).join(
        backlog_summary.select(
            *keys, name.alias("order_name"), "open_orders", "backlog"
        ),
        keys,
        "full",
    )


def compute_totals_by_year(records: Records) -> DataFrame:
    """Compute customer counts, revenue, backlog and mailing list size per ``year_filter``.

    The ``all`` row is always present. List sizes are summed from per-customer address counts, so
    the mailing lists are never materialized.
    """
    lines = union_by_name(
        records.sales.select(
            "year", "customer_code", F.col("net_amount").alias("revenue")
        ),
        records.orders.select(
            "year", "customer_code", F.col("open_amount").alias("backlog")
        ),
    )
    sums = F.sum("revenue").alias("revenue"), F.sum("backlog").alias("backlog")
    yearly = lines.groupBy("year", "customer_code").agg(*sums)
    active = (
        explode_year_filters(yearly).groupBy("year_filter", "customer_code").agg(*sums)
    )
    addresses = get_usable_addresses(records.contacts, records.opt_outs)
    customers = active.join(
        addresses.groupBy("customer_code").count(), "customer_code", "left"
    )
    all_years_placeholder = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL_YEARS).alias("year_filter")
    )
    return (
        union_by_name(customers, all_years_placeholder)
        .groupBy("year_filter")
        .agg(
            F.count("revenue").alias("sales_customers"),
            total("revenue").alias("revenue"),
            F.count("backlog").alias("backlog_customers"),
            total("backlog").alias("backlog"),
            total("count").alias("list_rows"),
        )
    )


def build_mailing_lists_by_year(records: Records) -> DataFrame:
    """Build a mailing list for each year, ignoring lines with a null year."""
    return mailing_list(records.with_lines(F.col("year").isNotNull()), per=["year"])
