"""Incrementally update stored summaries from loads of raw rows.

Each load is aggregated separately and merged with the stored rows for the affected keys; earlier
loads are never re-read. The load name is recorded in the same commit, so reruns are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import emails
from clientela.functions.measures import first_non_empty_name
from clientela.operators.cleansing import clean_contacts, clean_sales
from clientela.operators.summaries import (
    combine_sales_summaries,
    name_aggregates,
    summarize_sales,
)
from clientela.operators.years import year_label
from clientela.plans.joins import lookup_join
from clientela.plans.staging import stage
from clientela.sources.store import Store, Table

YEARLY_SALES = Table(
    "yearly_sales", key=("booked_year", "customer_code"), partition_by=("booked_year",)
)
# Rows without a valid address are stored with email '', since they can supply the customer name.
ADDRESS_OBSERVATIONS = Table("address_sightings", key=("customer_code", "email"))


def merge_sales_load(shipment_rows: DataFrame, store: Store, load: str) -> None:
    """Merge a load into ``YEARLY_SALES``. Late-arriving rows update their own booking year."""
    group_cols = ["booked_year"]
    idempotency_key = f"{YEARLY_SALES.name}/{load}"
    with store.commit() as commit:
        if not commit.has_applied(idempotency_key):
            sales_lines = clean_sales(shipment_rows).withColumn(
                "booked_year", year_label(F.col("year"))
            )
            summary = stage(summarize_sales(sales_lines, group_cols))
            commit.merge(
                YEARLY_SALES,
                summary,
                lambda summaries: combine_sales_summaries(summaries, group_cols),
            )
            commit.mark_applied(idempotency_key)


def merge_contact_load(contact_rows: DataFrame, store: Store, load: str) -> None:
    """Merge a load into ``ADDRESS_OBSERVATIONS``.

    Tracks the occurrence count and first and last seen timestamps per customer and address.
    """
    idempotency_key = f"{ADDRESS_OBSERVATIONS.name}/{load}"
    email = F.col("email")
    with store.commit() as commit:
        if not commit.has_applied(idempotency_key):
            observations = clean_contacts(contact_rows).withColumns(
                {
                    "email": F.when(emails.is_valid(email), email).otherwise(""),
                    "name_row_id": F.col("row_id"),
                    "first_row_id": F.col("row_id"),
                    "times_seen": F.lit(1),
                    "first_seen": F.col("received_at"),
                    "last_seen": F.col("received_at"),
                }
            )
            commit.merge(
                ADDRESS_OBSERVATIONS,
                stage(_aggregate_observations(observations)),
                _aggregate_observations,
            )
            commit.mark_applied(idempotency_key)


def _aggregate_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*ADDRESS_OBSERVATIONS.key).agg(
        *name_aggregates(F.col("name_row_id"), "first_row_id"),
        F.sum("times_seen").alias("times_seen"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def read_address_book(store: Store) -> DataFrame:
    """Return one row per customer and valid address, with the customer's first non-empty name.

    The name is resolved at read time, so a name change does not rewrite the customer's addresses.
    """
    observations = store.read(ADDRESS_OBSERVATIONS)
    customer_name = first_non_empty_name(F.col("name_row_id")).alias("customer_name")
    customer_names = observations.groupBy("customer_code").agg(customer_name)
    addresses = observations.filter(F.col("email") != "").drop("customer_name")
    return lookup_join(addresses, customer_names, ["customer_code"]).select(
        "customer_code",
        "email",
        "customer_name",
        "times_seen",
        "first_seen",
        "last_seen",
    )
