"""Build the mailing list: usable email addresses of directory customers with sales or open orders.

Two kinds of grouping columns are supported. ``scope`` columns, such as a batch, exist in both
contacts and lines and isolate unrelated data. ``per`` columns, such as a year, exist only in the
lines and produce one list per value from the same contacts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.cells import null_if_empty
from clientela.functions.measures import first_non_empty_name, total
from clientela.operators.cleansing import Records
from clientela.operators.directory import get_names_and_addresses
from clientela.plans.joins import lookup_join, union_by_name

LIST_COLUMNS = [
    "email",
    "customer_code",
    "customer_name",
    "has_sales",
    "has_open_orders",
]
ITALIAN_COLLATION = "it"
# Maps each customer name source to its column, in priority order.
NAME_SOURCES = {
    "directory": "customer_name",
    "sales": "sales_name",
    "orders": "order_name",
}


def summarize_activity(records: Records, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales and order lines into activity flags, names and revenue per customer."""
    keys = [*group_cols, "customer_code"]
    columns = [*keys, "customer_name", "row_id"]
    lines = union_by_name(
        records.sales.select(*columns, "net_amount", F.lit(True).alias("is_sale")),
        records.orders.select(*columns, F.lit(False).alias("is_sale")),
    )
    totals_by_name = lines.groupBy(*keys, "customer_name", "is_sale").agg(
        F.min("row_id").alias("row_id"), F.sum("net_amount").alias("revenue")
    )
    is_sale = F.col("is_sale")
    row_id = F.col("row_id")
    return totals_by_name.groupBy(*keys).agg(
        F.bool_or(is_sale).alias("has_sales"),
        F.bool_or(~is_sale).alias("has_open_orders"),
        first_non_empty_name(F.when(is_sale, row_id)).alias("sales_name"),
        first_non_empty_name(F.when(~is_sale, row_id)).alias("order_name"),
        total("revenue").alias("revenue"),
    )


def resolve_names(customers: DataFrame) -> DataFrame:
    """Pick each customer's first non-empty name from ``NAME_SOURCES`` and add ``name_source``."""
    names = (null_if_empty(column) for column in NAME_SOURCES.values())
    sources = (
        F.when(F.col(column) != "", source) for source, column in NAME_SOURCES.items()
    )
    return customers.withColumns(
        {
            "customer_name": F.coalesce(*names, F.lit("")),
            "name_source": F.coalesce(*sources, F.lit("none")),
        }
    ).drop("sales_name", "order_name")


def flag_activity(records: Records) -> DataFrame:
    """Return every directory customer with its activity flags, resolved name and ``is_listed``."""
    names, addresses = get_names_and_addresses(records.contacts, records.opt_outs)
    reachable = addresses.groupBy("customer_code").agg(
        F.lit(True).alias("is_reachable")
    )
    flagged = (
        names.join(summarize_activity(records), "customer_code", "left")
        .join(reachable, "customer_code", "left")
        .fillna(False, ["has_sales", "has_open_orders", "is_reachable"])
    )
    is_listed = F.col("is_reachable") & (F.col("has_sales") | F.col("has_open_orders"))
    return resolve_names(flagged).select(
        "customer_code",
        "has_sales",
        "has_open_orders",
        is_listed.alias("is_listed"),
        "customer_name",
        "name_source",
    )


def get_active_customers(records: Records) -> DataFrame:
    """Return directory customers that have a sales or order line and a usable email address."""
    return flag_activity(records).filter("is_listed").drop("is_listed")


def explode_emails(
    records: Records, scope: Sequence[str] = (), per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per active directory customer and usable email address.

    Includes the :func:`summarize_activity` columns. Lines are aggregated to one row per customer
    before the join with contacts.
    """
    join_keys = [*scope, "customer_code"]
    names, addresses = get_names_and_addresses(
        records.contacts, records.opt_outs, scope
    )
    active_customers = names.join(
        summarize_activity(records, [*scope, *per]), join_keys
    )
    return lookup_join(addresses, resolve_names(active_customers), join_keys)


def mailing_list(
    records: Records, scope: Sequence[str] = (), per: Sequence[str] = ()
) -> DataFrame:
    """Return ``LIST_COLUMNS``, unsorted, plus the row IDs for :func:`mailing_list_sort_order`."""
    entries = explode_emails(records, scope, per)
    return entries.select(*scope, *per, *LIST_COLUMNS, "first_row_id", "address_row_id")


def mailing_list_sort_order(collation: str = ITALIAN_COLLATION) -> list[Column]:
    """Return the sort keys: email under ``collation``, with ties broken by contact row order."""
    return [
        F.collate("email", collation),
        F.col("first_row_id"),
        F.col("address_row_id"),
    ]
