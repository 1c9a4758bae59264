"""Input loaders, defaults and output helpers shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clientela.operators import cleansing
from clientela.operators.cleansing import Records, Years
from clientela.plans.joins import union_by_name
from clientela.plans.staging import new_scratch_folder
from clientela.sources.store import Store, Table
from clientela.sources.tables import (
    CONTACT_ROWS,
    ORDER_ROWS,
    SHIPMENT_ROWS,
    SUPPRESSED_EMAILS,
)

# Default reporting period. Models are trained on data before this year and evaluated on it.
THIS_YEAR = 2026
LAST_YEAR = THIS_YEAR - 1
CUTOFF = date(THIS_YEAR, 1, 1)
AS_OF = date(THIS_YEAR + 1, 1, 1)


def load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned contact rows that have a customer code."""
    return cleansing.clean_contacts(CONTACT_ROWS.read(spark, data_dir))


def load_sales(spark: SparkSession, data_dir: str, year: Years = None) -> DataFrame:
    """Load the cleaned sales lines, optionally filtered by year."""
    return cleansing.clean_sales(SHIPMENT_ROWS.read(spark, data_dir), year)


def load_orders(spark: SparkSession, data_dir: str, year: Years = None) -> DataFrame:
    """Load the cleaned open order lines, optionally filtered by year."""
    return cleansing.clean_open_orders(ORDER_ROWS.read(spark, data_dir), year)


def load_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalized email opt-outs."""
    return cleansing.parse_opt_outs(SUPPRESSED_EMAILS.read(spark, data_dir))


def load_records(spark: SparkSession, data_dir: str, year: Years = None) -> Records:
    """Load all four cleaned inputs, optionally filtering sales and orders by year."""
    return Records(
        load_contacts(spark, data_dir),
        load_sales(spark, data_dir, year),
        load_orders(spark, data_dir, year),
        load_opt_outs(spark, data_dir),
    )


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at ``output``, or a new one in the shared scratch directory."""
    return Store(spark, output or new_scratch_folder(spark, "store"))


def select_output_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals to the nearest doubles."""
    types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            (
                F.col(name).cast("double").alias(name)
                if isinstance(types[name], DecimalType)
                else name
            )
            for name in columns or types
        )
    )


def union_stored_results(
    store: Store, tables: dict[str, Table], *scope_columns: str
) -> DataFrame:
    """Union the stored tables, tagged by ``result``; ``subject`` is the year or customer code."""
    snapshot = store.snapshot()
    tagged_dfs = (
        snapshot.read(table).withColumn(
            "result", F.lit("year" if name == "years" else name)
        )
        for name, table in tables.items()
    )
    column_mapping = {"customer_code": "subject", "year": "subject"}
    renamed_dfs = (df.withColumnsRenamed(column_mapping) for df in tagged_dfs)
    cast_dfs = (
        df.withColumn("subject", F.col("subject").cast("string")) for df in renamed_dfs
    )
    union_df = union_by_name(*cast_dfs).fillna({"email": ""})
    keys = [*scope_columns, "result", "subject", "email"]
    return select_output_columns(union_df, *keys, *union_df.drop(*keys).columns)
