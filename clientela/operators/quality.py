"""Data quality checks for issues in the exports that cleansing silently ignores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import cells, dates
from clientela.operators.cleansing import CellParser, parse_column
from clientela.operators.years import year_label
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.projection import with_expensive_columns
from clientela.plans.staging import stage


def _is_non_blank(cell: cells.Cell) -> Column:
    return F.coalesce(cells.trim(cell["text"]) != "", cells.is_filled(cell))


def code_problem(cell: cells.Cell) -> Column:
    """Return ``no_customer`` if the row will be dropped because its customer code is missing."""
    return F.when(~_is_non_blank(cell), "no_customer")


def date_problem(cell: cells.Cell) -> Column:
    """Return the reason code for an invalid date cell, or null.

    ``unreadable_date`` means a non-blank value cannot be parsed. ``rolled_date`` means the date
    overflows into another month.
    """
    is_unparseable = dates.timestamp(cell).isNull() & _is_non_blank(cell)
    return F.when(is_unparseable, "unreadable_date").when(
        dates.has_date_overflow(cell), "rolled_date"
    )


def number_problem(cell: cells.Cell) -> Column:
    """Return the reason code for an invalid numeric cell, or null.

    ``unreadable_number`` means a non-blank value cannot be parsed and defaults to 0.
    ``decimal_dot`` means parsing drops a decimal point, inflating the value 10 or 100 times.
    """
    is_unparseable = cells.try_parse_amount(cell).isNull() & _is_non_blank(cell)
    has_decimal_dot = cells.trim(cell["text"]).rlike(r"\.\d\d?\z")
    return F.when(is_unparseable, "unreadable_number").when(
        has_decimal_dot, "decimal_dot"
    )


SHIPMENT_CHECKS = {
    "customer_code": code_problem,
    "ship_date": date_problem,
    "quantity": number_problem,
    "amount": number_problem,
}
ORDER_CHECKS = {
    "customer_code": code_problem,
    "order_date": date_problem,
    "open_qty": number_problem,
    "open_amount": number_problem,
}


def find_invalid_rows(
    raw_rows: DataFrame, checks: Mapping[str, CellParser]
) -> DataFrame:
    """Return the raw rows that fail any check, with their original values and a ``problems`` array."""
    reasons = {
        f"_{name}": parse_column(raw_rows, name, check)
        for name, check in checks.items()
    }
    check_results = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_{name}").alias("reason"),
            parse_column(raw_rows, name, cells.key_text).alias("raw_value"),
        )
        for name in checks
    )
    problems = F.filter(
        F.array(*check_results), lambda result: result["reason"].isNotNull()
    )
    invalid_rows = with_expensive_columns(raw_rows, reasons).filter(
        F.coalesce(*reasons).isNotNull()
    )
    return invalid_rows.select(*raw_rows.columns, problems.alias("problems"))


def find_duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Find groups of sales lines duplicated across data deliveries, with their excess revenue.

    Identical lines within the earliest delivery are not counted as duplicates, because a customer
    can make the same purchase twice.
    """
    dedup_keys = [
        "customer_code",
        "shipped_at",
        "is_return",
        "item_code",
        "item_description",
    ]
    dedup_keys += ["quantity", "net_amount"]
    deliveries = sales.groupBy(*dedup_keys, "received_at").agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("lines")
    )
    return (
        deliveries.groupBy(*dedup_keys)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.sum("lines").alias("line_count"),
            F.count("*").alias("deliveries"),
            (F.sum("lines") - F.min_by("lines", "received_at")).alias("excess_lines"),
        )
        .filter(F.col("deliveries") > 1)
        .select(
            "first_row_id",
            "customer_code",
            "line_count",
            "deliveries",
            "excess_lines",
            (F.col("excess_lines") * F.col("net_amount")).alias("excess_revenue"),
        )
    )


def reconcile_booking_years(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate revenue and backlog by booking year and the calendar year of each line's date."""

    def select_years(
        lines: DataFrame, source: str, date_col: str, amount_col: str
    ) -> DataFrame:
        return lines.select(
            F.lit(source).alias("source"),
            year_label(F.col("year")).alias("booked_year"),
            year_label(F.year(date_col)).alias("date_year"),
            "customer_code",
            F.col(amount_col).alias("amount"),
        )

    lines = union_by_name(
        select_years(sales, "sales", "shipped_at", "net_amount"),
        select_years(orders, "orders", "created_at", "open_amount"),
    )
    return lines.groupBy("source", "booked_year", "date_year").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_code").alias("customers"),
        F.sum("amount").alias("amount"),
    )


def find_name_conflicts(
    contacts: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find customers with multiple names (case-insensitive) and count each name per source."""
    sources = {"contact_count": contacts, "sales_count": sales, "order_count": orders}
    source_names = (
        df.select("customer_code", "customer_name", F.lit(source).alias("source"))
        for source, df in sources.items()
    )
    name_counts = stage(
        union_by_name(*source_names)
        .filter(F.col("customer_name") != "")
        .groupBy("customer_code", F.lower("customer_name").alias("folded_name"))
        .agg(
            *(F.count_if(F.col("source") == source).alias(source) for source in sources)
        )
    )
    conflicts = name_counts.groupBy("customer_code").count().filter(F.col("count") > 1)
    return lookup_join(name_counts, conflicts, ["customer_code"], "left_semi")
