"""Queries for email domain typos, related customers and duplicate customers."""

from pyspark.sql import DataFrame, SparkSession

from clientela.operators import cleansing, duplicates, matching
from clientela.queries.common import (
    load_contacts,
    load_opt_outs,
    load_orders,
    load_sales,
    select_output_columns,
)
from clientela.sources.tables import CONTACT_ROWS


def email_domain_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains of well-formed emails that are likely typos of a more common domain."""
    return matching.find_domain_typos(
        cleansing.parse_contacts(CONTACT_ROWS.read(spark, data_dir))
    )


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of customers linked directly or transitively by email, with their revenue."""
    loaders = load_contacts, load_sales, load_opt_outs
    return select_output_columns(
        matching.group_customers_by_shared_email(
            *(load(spark, data_dir) for load in loaders)
        )
    )


def similar_customer_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of customers with similar names, which may be duplicates of the same company."""
    return matching.find_similar_customer_names(
        load_contacts(spark, data_dir), threshold
    )


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer code to a master record, matching on names, emails and purchase history."""
    loaders = load_contacts, load_sales, load_orders
    return select_output_columns(
        duplicates.build_master_records(*(load(spark, data_dir) for load in loaders))
    )
