"""Parse raw export rows into typed contacts, sales lines and open order lines.

Input columns may be cells or plain values. Other columns pass through, including ``row_id``,
which defines the row order and can be any unique, sortable value. "First" always means first
by ``row_id``.
"""

from collections.abc import Callable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from clientela.functions import cells, dates, emails
from clientela.plans.projection import with_expensive_columns

CellParser = Callable[[cells.Cell], Column]
# A single year, a list of years, or None for all years.
Years = int | list[int] | None

CUSTOMER_PARSERS = {"customer_code": cells.key_text, "customer_name": cells.label_text}
ITEM_PARSERS = {"item_code": cells.label_text, "item_description": cells.label_text}
CONTACT_PARSERS = {**CUSTOMER_PARSERS, "email": emails.address}
SHIPMENT_PARSERS = {
    **CUSTOMER_PARSERS,
    **ITEM_PARSERS,
    "ship_year": cells.stated_year,
    "ship_type": cells.label_text,
    "ship_date": dates.timestamp,
    "quantity": cells.amount,
    "amount": cells.amount,
}
ORDER_PARSERS = {
    **CUSTOMER_PARSERS,
    **ITEM_PARSERS,
    "order_year": cells.stated_year,
    "order_no": cells.key_text,
    "order_date": dates.timestamp,
}
UNDELIVERED_PARSERS = {"open_qty": cells.amount, "open_amount": cells.amount}

# A shipment type that starts with one of these letters is a return ("reso").
RETURN_INITIALS = ["R", "r"]
# Separates the item code from the description in a label.
LABEL_SEPARATOR = " — "


def parse_column(df: DataFrame, name: str, reader: CellParser) -> Column:
    """Parse column ``name`` with ``reader``. The column may hold cells or plain values."""
    return _build_parser_expression(reader, df.schema[name])


def parse_columns(df: DataFrame, parsers: Mapping[str, CellParser]) -> DataFrame:
    """Replace each column listed in ``parsers`` with its parsed value."""
    columns = {name: parse_column(df, name, parser) for name, parser in parsers.items()}
    return with_expensive_columns(df, columns)


@cache
def _build_parser_expression(reader: CellParser, column: StructField) -> Column:
    """Build a column's parser expression. Cached because this takes hundreds of JVM calls."""
    return reader(cells.as_cell(F.col(column.name), column.dataType))


def parse_contacts(contact_rows: DataFrame) -> DataFrame:
    """Parse each contact's customer code, name and normalised email address as strings."""
    return parse_columns(contact_rows, CONTACT_PARSERS)


def parse_opt_outs(suppressed_emails: DataFrame) -> DataFrame:
    """Normalise opt-out email addresses in the same way as contact addresses."""
    return parse_columns(suppressed_emails, {"email": emails.address})


def parse_shipments(shipment_rows: DataFrame) -> DataFrame:
    """Parse shipment rows into typed columns, including ``shipped_at`` and the booking ``year``."""
    parsed = parse_columns(shipment_rows, SHIPMENT_PARSERS).withColumnRenamed(
        "ship_date", "shipped_at"
    )
    return derive_year(parsed, "ship_year", "shipped_at")


def parse_orders(order_rows: DataFrame, only_open: bool = False) -> DataFrame:
    """Parse order rows into typed columns, including ``created_at`` and the booking ``year``.

    Most rows are closed, so ``only_open`` filters them out before the other columns are parsed.
    """
    orders = parse_columns(order_rows, UNDELIVERED_PARSERS)
    parsed = parse_columns(
        filter_open_orders(orders) if only_open else orders, ORDER_PARSERS
    )
    parsed = parsed.withColumnRenamed("order_date", "created_at")
    return derive_year(parsed, "order_year", "created_at")


def derive_year(df: DataFrame, year_column: str, date_column: str) -> DataFrame:
    """Add ``year`` and ``year_source``. ``year_column`` takes precedence over ``date_column``."""
    source = (
        F.when(F.col(year_column).isNotNull(), "cell")
        .when(F.col(date_column).isNotNull(), "date")
        .otherwise("none")
    )
    year = F.coalesce(year_column, F.year(date_column))
    return df.withColumns({"year": year, "year_source": source}).drop(year_column)


def filter_rows_with_customer(df: DataFrame) -> DataFrame:
    """Keep the parsed rows with a non-empty customer code."""
    return df.filter(F.col("customer_code") != "")


def filter_open_orders(orders: DataFrame) -> DataFrame:
    """Keep the parsed order rows with a positive open quantity or amount."""
    return orders.filter((F.col("open_qty") > 0) | (F.col("open_amount") > 0))


def sign_returns(shipments: DataFrame) -> DataFrame:
    """Add ``is_return`` and ``net_amount``. Returns are negated, so a return of -10 becomes 10."""
    is_return = F.substring("ship_type", 1, 1).isin(RETURN_INITIALS)
    net_amount = F.when(is_return, -F.col("amount")).otherwise(F.col("amount"))
    return shipments.withColumns({"is_return": is_return, "net_amount": net_amount})


def label_items(lines: DataFrame) -> DataFrame:
    """Add ``label`` by concatenating the item code and description, skipping empty values."""
    parts = cells.null_if_empty("item_code"), cells.null_if_empty("item_description")
    return lines.withColumn("label", F.concat_ws(LABEL_SEPARATOR, *parts))


def of_year(lines: DataFrame, year: Years) -> DataFrame:
    """Filter lines by booking ``year``. ``None`` keeps all lines, even those with a null year."""
    return lines if year is None else lines.filter(F.col("year").isin(year))


def clean_contacts(contact_rows: DataFrame) -> DataFrame:
    """Return the parsed contacts that have a customer code, regardless of email validity."""
    return filter_rows_with_customer(
        parse_contacts(contact_rows.filter(F.col("customer_code").isNotNull()))
    )


def clean_sales(shipment_rows: DataFrame, year: Years = None) -> DataFrame:
    """Return sales lines: purchases and returns with a customer code. Duplicates are preserved."""
    parsed = parse_shipments(_prefilter_raw_rows(shipment_rows, "ship_year", year))
    return sign_returns(of_year(filter_rows_with_customer(parsed), year)).drop(
        "ship_type", "year_source"
    )


def clean_open_orders(order_rows: DataFrame, year: Years = None) -> DataFrame:
    """Return the order lines that have a customer code and are not fully delivered."""
    parsed = parse_orders(
        _prefilter_raw_rows(order_rows, "order_year", year), only_open=True
    )
    return of_year(filter_rows_with_customer(parsed), year).drop("year_source")


def _prefilter_raw_rows(raw_df: DataFrame, year_column: str, year: Years) -> DataFrame:
    """Drop rows with a null customer code or an explicit, non-matching year at scan time."""
    df = raw_df.filter(F.col("customer_code").isNotNull())
    if year is None:
        return df
    stated_year = parse_column(df, year_column, cells.stated_year)
    return df.filter(F.coalesce(stated_year.isin(year), F.lit(True)))


CLEANERS = {
    "contacts": clean_contacts,
    "sales": clean_sales,
    "orders": clean_open_orders,
}


class Records(NamedTuple):
    """The cleaned contact, sales, open order and opt-out DataFrames."""

    contacts: DataFrame
    sales: DataFrame
    orders: DataFrame
    opt_outs: DataFrame

    @classmethod
    def from_raw(
        cls,
        contacts: DataFrame,
        sales: DataFrame,
        orders: DataFrame,
        opt_outs: DataFrame | None,
    ) -> "Records":
        """Clean the three raw exports and the optional suppression list."""
        if opt_outs is None:
            opt_outs = contacts.select("email").limit(0)
        return cls(
            clean_contacts(contacts),
            clean_sales(sales),
            clean_open_orders(orders),
            parse_opt_outs(opt_outs),
        )

    def with_lines(self, condition: Column) -> "Records":
        """Filter sales and order lines by ``condition``, leaving contacts and opt-outs as is."""
        return self._replace(
            sales=self.sales.filter(condition), orders=self.orders.filter(condition)
        )

    def of_year(self, year: int | None) -> "Records":
        """Filter sales and order lines by ``year``. ``None`` keeps all lines."""
        return self if year is None else self.with_lines(F.col("year") == year)
