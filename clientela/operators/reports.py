"""Format results for display, with sorting and Italian headers and value formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import formats
from clientela.operators.mailing import ITALIAN_COLLATION, mailing_list_sort_order
from clientela.operators.summaries import ranked
from clientela.plans.ordering import number_rows

# Column headers for the exported mailing list.
LIST_HEADINGS = [
    "Email",
    "Codice cliente",
    "Ragione sociale",
    "Ha acquistato?",
    "Ha ordini aperti?",
]
# Labels for the reporting period.
ONE_YEAR, EVERY_YEAR = "anno ", "tutti gli anni"


def format_sales_report(sales_summary: DataFrame) -> DataFrame:
    """Format a sales summary for display, ranked by descending revenue."""
    return ranked(sales_summary, "revenue").select(
        "position",
        F.col("customer_code").alias("codice"),
        F.col("customer_name").alias("ragione_sociale"),
        formats.format_integer(F.col("line_count")).alias("spedizioni"),
        formats.format_euro(F.col("revenue")).alias("fatturato"),
        formats.day(F.col("last_shipped_at")).alias("ultimo_acquisto"),
    )


def format_backlog_report(backlog_summary: DataFrame) -> DataFrame:
    """Format a backlog summary for display, ranked by descending backlog."""
    return ranked(backlog_summary, "backlog").select(
        "position",
        F.col("customer_code").alias("codice"),
        F.col("customer_name").alias("ragione_sociale"),
        formats.format_integer(F.col("open_orders")).alias("ordini_aperti"),
        formats.format_euro(F.col("backlog")).alias("backlog"),
        F.col("item_preview").alias("articoli"),
    )


def format_totals_report(totals_by_year: DataFrame) -> DataFrame:
    """Format the totals for each year filter option: all years first, then by descending year."""
    year = F.col("year_filter").try_cast("int")
    period = F.coalesce(
        F.concat(F.lit(ONE_YEAR), year.cast("string")), F.lit(EVERY_YEAR)
    )
    return number_rows(totals_by_year, [year.desc_nulls_first()]).select(
        "position",
        period.alias("periodo"),
        formats.format_integer(F.col("sales_customers")).alias("clienti_con_acquisti"),
        formats.format_euro(F.col("revenue")).alias("fatturato_totale"),
        formats.format_integer(F.col("backlog_customers")).alias(
            "clienti_con_ordini_aperti"
        ),
        formats.format_euro(F.col("backlog")).alias("backlog_totale"),
        formats.format_integer(F.col("list_rows")).alias("indirizzi_email"),
    )


def format_mailing_report(
    mailing_list: DataFrame, collation: str = ITALIAN_COLLATION
) -> DataFrame:
    """Sort a mailing list and format it as five string columns matching ``LIST_HEADINGS``."""
    return mailing_list.orderBy(*mailing_list_sort_order(collation)).select(
        "email",
        "customer_code",
        "customer_name",
        formats.format_yes_no(F.col("has_sales")).alias("has_sales"),
        formats.format_yes_no(F.col("has_open_orders")).alias("has_open_orders"),
    )
