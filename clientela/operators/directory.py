"""Build the directory of customer names and email addresses from the contacts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import emails
from clientela.operators.summaries import (
    get_first_occurrences,
    get_names_from_occurrences,
)
from clientela.plans.joins import lookup_join


def valid_emails(contacts: DataFrame) -> DataFrame:
    """Keep the contacts with a well-formed email address."""
    return contacts.filter(emails.is_valid(F.col("email")))


def suppress_emails(df: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Drop rows whose email exactly matches an opt-out; a bare domain suppresses nothing."""
    return lookup_join(df, opt_outs.select("email").distinct(), ["email"], "left_anti")


def screen_emails(contacts: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Add ``status``: ``empty``, ``invalid``, ``suppressed`` or ``usable``."""
    opted_out = opt_outs.groupBy("email").agg(F.lit(True).alias("opted_out"))
    status = (
        F.when(F.col("email") == "", "empty")
        .when(~emails.is_valid(F.col("email")), "invalid")
        .when(F.col("opted_out"), "suppressed")
        .otherwise("usable")
    )
    screened = lookup_join(contacts, opted_out, ["email"], "left").withColumn(
        "status", status
    )
    return screened.drop("opted_out")


def get_usable_addresses(
    contacts: DataFrame, opt_outs: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a row per customer and valid, unsuppressed address, with its first ``address_row_id``.

    An address shared by several customers is kept for each of them.
    """
    grouped = valid_emails(contacts).groupBy(*group_cols, "customer_code", "email")
    return suppress_emails(
        grouped.agg(F.min("row_id").alias("address_row_id")), opt_outs
    )


def get_names_and_addresses(
    contacts: DataFrame, opt_outs: DataFrame, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return customer names and :func:`get_usable_addresses` from one pass over the contacts."""
    occurrences = get_first_occurrences(
        contacts, *group_cols, "customer_code", "customer_name", "email"
    )
    return get_names_from_occurrences(occurrences, group_cols), get_usable_addresses(
        occurrences, opt_outs, group_cols
    )


def contact_directory(contacts: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Return one row per customer with its name, usable ``emails`` and ``email_count``.

    A row with an unusable address still contributes the customer and its name.
    """
    customers, addresses = get_names_and_addresses(contacts, opt_outs)
    return with_emails(customers.drop("name_row_id"), addresses)


def with_emails(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add each customer's ``emails`` as a sorted, space-separated string, and ``email_count``.

    Intended for display. This is the only place that collects a customer's addresses in a single
    task, which building one string requires. Jobs store and join them as separate rows.
    """
    emails_by_customer = addresses.groupBy("customer_code").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("email"))).alias("emails"),
        F.count("*").alias("email_count"),
    )
    enriched = customers.join(emails_by_customer, "customer_code", "left")
    return enriched.fillna({"emails": "", "email_count": 0})
