"""Queries for the contact directory, the mailing list and its exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.jobs import lists
from clientela.operators import audience, cleansing, directory, mailing, reports
from clientela.operators.mailing import LIST_COLUMNS
from clientela.plans.ordering import number_rows
from clientela.queries.common import (
    AS_OF,
    LAST_YEAR,
    THIS_YEAR,
    load_contacts,
    load_opt_outs,
    load_records,
    open_store,
    select_output_columns,
)
from clientela.sources import exports
from clientela.sources.tables import CONTACT_ROWS

CONTACT_COLUMNS = ["row_id", "customer_code", "email"]


def mailing_list(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return valid, unsuppressed emails of customers with sales or open orders, sorted by email."""
    entries_df = mailing.mailing_list(load_records(spark, data_dir, year))
    return number_rows(entries_df, mailing.mailing_list_sort_order()).select(
        "position", *LIST_COLUMNS
    )


def screen_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contact row's email as empty, invalid, suppressed or usable."""
    contacts_df = cleansing.parse_contacts(CONTACT_ROWS.read(spark, data_dir))
    return directory.screen_emails(contacts_df, load_opt_outs(spark, data_dir)).select(
        *CONTACT_COLUMNS, "status"
    )


def filter_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose email is well-formed."""
    return directory.valid_emails(load_contacts(spark, data_dir)).select(
        *CONTACT_COLUMNS
    )


def suppress_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose email is well-formed and not on the opt-out list."""
    valid_df = filter_valid_emails(spark, data_dir)
    return directory.suppress_emails(valid_df, load_opt_outs(spark, data_dir))


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contacts into one row per customer, with its name and usable emails."""
    input_dfs = load_contacts(spark, data_dir), load_opt_outs(spark, data_dir)
    return directory.contact_directory(*input_dfs).select(
        "customer_code", "customer_name", "emails", "email_count", "first_row_id"
    )


def flag_activity(
    spark: SparkSession, data_dir: str, year: int | None = THIS_YEAR
) -> DataFrame:
    """Return each directory customer's resolved name and sales, open order and mailing flags."""
    return mailing.flag_activity(load_records(spark, data_dir, year))


def active_customers(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the directory customers that have sales or open orders, and a usable email."""
    active_df = mailing.get_active_customers(load_records(spark, data_dir, year))
    return active_df.select("customer_code", "has_sales", "has_open_orders")


def resolve_names(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each directory customer's resolved name and its source export."""
    flagged_df = mailing.flag_activity(load_records(spark, data_dir, year))
    return flagged_df.select("customer_code", "customer_name", "name_source")


def explode_emails(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return one row per active customer and usable email, with the customer's revenue."""
    entries_df = mailing.explode_emails(load_records(spark, data_dir, year))
    return select_output_columns(entries_df, "customer_code", "email", "revenue")


def sort_by_email(
    spark: SparkSession,
    data_dir: str,
    year: int | None = THIS_YEAR,
    collation: str = mailing.ITALIAN_COLLATION,
) -> DataFrame:
    """Sort the year's recipients by email using the given collation."""
    entries_df = mailing.mailing_list(load_records(spark, data_dir, year))
    numbered_df = number_rows(entries_df, mailing.mailing_list_sort_order(collation))
    return numbered_df.select("position", "email", "customer_code")


def mailing_list_size(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count the rows in the mailing list; a shared email counts once per customer."""
    entries_df = mailing.mailing_list(load_records(spark, data_dir, year))
    return entries_df.agg(F.count("*").alias("list_rows"))


def mailing_report(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the sorted mailing list as text, with its flags in Italian."""
    return reports.format_mailing_report(
        mailing.mailing_list(load_records(spark, data_dir, year))
    )


def export_mailing_csv(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the mailing list as CSV files, and return the records read back."""
    return exports.read_csv(
        spark, _export(spark, data_dir, year, output, "csv"), LIST_COLUMNS
    )


def export_mailing_xlsx(
    spark: SparkSession,
    data_dir: str,
    year: int | None = THIS_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Export one year's mailing list as XLSX workbooks, and return the rows read back."""
    return exports.read_xlsx(
        spark, _export(spark, data_dir, year, output, "xlsx"), LIST_COLUMNS
    )


def export_mailing_txt(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export only the mailing list's emails as plain text, and return the lines read back."""
    return exports.read_txt(
        spark, _export(spark, data_dir, year, output, "txt"), "email"
    )


def _export(
    spark: SparkSession,
    data_dir: str,
    year: int | None,
    output: str | None,
    file_format: str,
) -> str:
    records = load_records(spark, data_dir, year)
    store = open_store(spark, output)
    return lists.export_mailing_list(records, store, [file_format])[file_format]


def mailing_lists_by_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the yearly mailing lists partitioned by year, and return them all."""
    store = open_store(spark, output)
    lists.publish_yearly_lists(load_records(spark, data_dir), store)
    return store.read(lists.YEARLY_LISTS)


def mailing_list_changes(
    spark: SparkSession,
    data_dir: str,
    old_year: int = LAST_YEAR,
    new_year: int = THIS_YEAR,
) -> DataFrame:
    """Diff two years' mailing lists to find the entries to add, remove or update in a mail tool."""
    records = load_records(spark, data_dir, [old_year, new_year])
    return audience.diff_mailing_lists(records, old_year, new_year)


def unique_recipients(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Deduplicate recipients by email so that a shared mailbox gets one message."""
    return audience.deduplicate_recipients(load_records(spark, data_dir, year))


def unreachable_customers(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Find active customers missing from the mailing list, with the reason and amounts affected."""
    return select_output_columns(
        audience.find_unreachable_customers(load_records(spark, data_dir, year))
    )


def win_back_list(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, idle_days: int = 365
) -> DataFrame:
    """Return the emails of lapsed buyers that have no open orders."""
    return select_output_columns(
        audience.build_win_back_list(load_records(spark, data_dir), as_of, idle_days)
    )


def suppression_impact(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Report what each opt-out removes from the mailing list, including unmatched opt-outs."""
    return audience.compute_suppression_impact(load_records(spark, data_dir, year))


def email_domain_summary(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the mailing list size per recipient domain, for planning send rates."""
    return audience.summarize_domains(
        mailing.mailing_list(load_records(spark, data_dir, year))
    )
