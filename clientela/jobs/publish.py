"""End-to-end job that builds the years, sales, backlog and mailing list from three raw exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.layouts import KINDS, LAYOUTS
from clientela.operators import cleansing, quality
from clientela.operators.audience import stage_counts
from clientela.operators.cleansing import Records
from clientela.operators.mailing import (
    LIST_COLUMNS,
    mailing_list_sort_order,
    mailing_list,
)
from clientela.operators.summaries import (
    summarize_backlog,
    summary_sort_order,
    summarize_sales,
)
from clientela.operators.years import get_available_years
from clientela.plans.joins import union_by_name
from clientela.plans.staging import map_concurrently
from clientela.sources.filesystem import Folder
from clientela.sources.store import Commit, Snapshot, Store, Table
from clientela.sources.tables import ORDER_ROWS, SHIPMENT_ROWS, read_suppression_list

CONTACTS = Table("contacts")
SALES_LINES = Table("sales_lines", partition_by=("year",))
OPEN_LINES = Table("open_lines", partition_by=("year",))
OPT_OUTS = Table("opt_outs")
CLEANED_TABLES = (CONTACTS, SALES_LINES, OPEN_LINES, OPT_OUTS)
RUN_COUNTS = Table("run_counts")
BAD_ROWS = Table("bad_rows", partition_by=("source",))

# Output columns of each result table.
RESULT_COLUMNS = {
    "years": ["year"],
    "sales": [
        "customer_code",
        "customer_name",
        "line_count",
        "revenue",
        "last_shipped_at",
    ],
    "backlog": [
        "customer_code",
        "customer_name",
        "open_orders",
        "backlog",
        "item_preview",
    ],
    "list": LIST_COLUMNS,
}
MAILING_LIST = Table("list", key=("email", "customer_code"))
RESULT_TABLES = {**{name: Table(name) for name in RESULT_COLUMNS}, "list": MAILING_LIST}


class InputError(ValueError):
    """Raised when a run cannot start because its inputs are missing or invalid."""


@dataclass(frozen=True)
class InputPaths:
    """Paths to a run's raw Parquet tables. Only the suppression list is optional."""

    contacts: str | None
    sales: str | None
    orders: str | None
    suppressed: str | None = None


def require_inputs(spark: SparkSession, locations: Mapping[str, str | None]) -> None:
    """Raise :class:`InputError` listing every input whose path is unset or does not exist."""
    missing = [
        name
        for name, path in locations.items()
        if not path or not Folder(spark, path).exists()
    ]
    if missing:
        raise InputError(f"missing inputs: {', '.join(missing)}")


def read_inputs(spark: SparkSession, inputs: InputPaths) -> Records:
    """Read, validate and clean the inputs.

    Raises :class:`InputError` listing all missing inputs or, if they all exist, the missing
    columns of the first input that fails schema validation.
    """
    locations = {kind: getattr(inputs, kind) for kind in sorted(KINDS)}
    required_columns = {layout.kind: ["row_id", *layout.columns] for layout in LAYOUTS}
    if inputs.suppressed is not None:
        locations["suppressed"], required_columns["suppressed"] = inputs.suppressed, [
            "email"
        ]
    require_inputs(spark, locations)

    tables = {}
    for name, columns in required_columns.items():
        if name in KINDS:
            tables[name] = spark.read.parquet(locations[name])
        else:
            tables[name] = read_suppression_list(spark, locations[name])
        if missing := [
            column for column in columns if column not in tables[name].columns
        ]:
            raise InputError(f"{name}: missing columns: {', '.join(missing)}")
    return Records.from_raw(*(tables[kind] for kind in KINDS), tables.get("suppressed"))


def build_results(
    records: Records, year: int | None, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the four sorted results in ``RESULT_COLUMNS``. ``years`` ignores the year filter."""
    year_records = records.of_year(year)
    unsorted = {
        "years": (
            get_available_years(records.sales, records.orders, *scope),
            [F.desc("year")],
        ),
        "sales": (
            summarize_sales(year_records.sales, scope),
            summary_sort_order("revenue"),
        ),
        "backlog": (
            summarize_backlog(year_records.orders, scope),
            summary_sort_order("backlog"),
        ),
        "list": (mailing_list(year_records, scope), mailing_list_sort_order()),
    }
    return {
        name: df.orderBy(*scope, *sort_order).select(*scope, *RESULT_COLUMNS[name])
        for name, (df, sort_order) in unsorted.items()
    }


def publish_activity(inputs: InputPaths, store: Store, year: int | None = None) -> None:
    """Publish the cleaned inputs and the results for ``year``, overwriting the previous run."""
    records = read_inputs(store.spark, inputs)
    records = records._replace(opt_outs=records.opt_outs.select("email"))
    with store.commit() as commit:
        map_concurrently(store.spark, commit.replace, CLEANED_TABLES, records)
        _publish_results(commit, year)


def switch_year(store: Store, year: int | None) -> None:
    """Overwrite the published results with those for ``year``, reusing the cleaned tables."""
    with store.commit() as commit:
        _publish_results(commit, year)


def published_records(snapshot: Snapshot) -> Records:
    """Read the cleaned records written by :func:`publish_activity`."""
    if not all(map(snapshot.has, CLEANED_TABLES)):
        raise InputError("nothing has been published there yet")
    return Records(*map(snapshot.read, CLEANED_TABLES))


def _publish_results(commit: Commit, year: int | None) -> None:
    records = published_records(commit)
    tables = {
        RESULT_TABLES[name]: df for name, df in build_results(records, year).items()
    }
    tables[RUN_COUNTS] = stage_counts(records, year)
    map_concurrently(commit.spark, commit.replace, tables, tables.values())


def write_sales_lines(shipment_rows: DataFrame, store: Store) -> None:
    """Overwrite ``SALES_LINES`` with the cleaned rows, partitioned by year, without a shuffle."""
    with store.commit() as commit:
        commit.replace(SALES_LINES, cleansing.clean_sales(shipment_rows))


def write_open_lines(order_rows: DataFrame, store: Store) -> None:
    """Overwrite ``OPEN_LINES`` with the cleaned rows, partitioned by year, without a shuffle."""
    with store.commit() as commit:
        commit.replace(OPEN_LINES, cleansing.clean_open_orders(order_rows))


def audit_run(records: Records, store: Store, year: int | None = None) -> None:
    """Overwrite ``RUN_COUNTS`` with the counts at each pipeline stage for ``year``."""
    with store.commit() as commit:
        commit.replace(RUN_COUNTS, stage_counts(records, year))


def quarantine_bad_rows(
    shipment_rows: DataFrame, order_rows: DataFrame, store: Store
) -> None:
    """Overwrite ``BAD_ROWS`` with the raw rows that have a value cleansing drops or corrupts."""
    invalid_by_source = {
        SHIPMENT_ROWS.name: quality.find_invalid_rows(
            shipment_rows, quality.SHIPMENT_CHECKS
        ),
        ORDER_ROWS.name: quality.find_invalid_rows(order_rows, quality.ORDER_CHECKS),
    }
    tagged_dfs = (
        df.withColumn("source", F.lit(name)) for name, df in invalid_by_source.items()
    )
    with store.commit() as commit:
        commit.replace(BAD_ROWS, union_by_name(*tagged_dfs))
