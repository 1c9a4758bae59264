"""Load workbooks into stored tables and quarantine invalid files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.cells import is_filled
from clientela.functions.measures import first_non_empty_name, total
from clientela.layouts import CONTACTS, ORDERS, SALES, Layout
from clientela.operators.directory import get_usable_addresses
from clientela.operators.sheets import flatten_cell
from clientela.operators.uploads import (
    UPLOAD_COLUMNS,
    Intake,
    select_uploads_by_id,
    select_current_uploads,
    get_latest_uploads,
)
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.staging import map_concurrently, stage
from clientela.sources import workbooks
from clientela.sources.store import Store, Table

PATH_KEY = ("batch_id", "path")
SHEETS = Table("sheets")
UNREADABLE_FILES = Table("unreadable_files")
DIRECTORY = Table("directory")
ADDRESSES = Table("directory_addresses")
CONTACT_QUARANTINE = Table("contact_quarantine")


@dataclass(frozen=True)
class LineTables:
    """The line item, upload history and quarantine tables for one kind of export."""

    layout: Layout
    lines: Table
    uploads: Table
    quarantine: Table


SALES_TABLES = LineTables(
    SALES,
    Table("workbook_sales_lines", key=PATH_KEY, partition_by=("year",)),
    Table("sales_uploads"),
    Table("sales_quarantine"),
)
ORDER_TABLES = LineTables(
    ORDERS,
    Table("workbook_open_lines", key=PATH_KEY, partition_by=("year",)),
    Table("order_uploads"),
    Table("order_quarantine"),
)
LINE_TABLES = {tables.layout.kind: tables for tables in (SALES_TABLES, ORDER_TABLES)}


def load_sheets(uploads: DataFrame, store: Store) -> None:
    """Overwrite ``SHEETS`` with all sheet rows and ``UNREADABLE_FILES`` with decoding failures."""
    with store.commit() as commit:
        commit.replace(
            SHEETS, workbooks.decode(uploads.select("file_id", "path", "content"))
        )
        failures = commit.read(SHEETS).filter(F.col("error").isNotNull())
        commit.replace(UNREADABLE_FILES, failures.select("file_id", "path", "error"))


def read_stored_cells(store: Store) -> DataFrame:
    """Return one row per non-blank cell in ``SHEETS``, excluding partially decoded files."""
    snapshot = store.snapshot()
    return (
        lookup_join(
            snapshot.read(SHEETS),
            snapshot.read(UNREADABLE_FILES),
            ["file_id"],
            "left_anti",
        )
        .select("*", F.posexplode("cells").alias("col_index", "cell"))
        .filter(is_filled(F.col("cell")))
        .select(
            "file_id",
            "sheet_index",
            "row_index",
            "col_index",
            "sheet",
            *flatten_cell("cell")
        )
    )


def load_lines(uploads: DataFrame, store: Store, tables: LineTables) -> None:
    """Incrementally load the unprocessed uploads for one kind of export.

    The latest upload for a path replaces all of that path's lines, or just deletes them if it is
    invalid. Older uploads are recorded but never decoded. Lines and upload history are committed
    together, so a load can safely be interrupted, rerun or overlap with an earlier one.
    """
    uploads = uploads.filter(F.col("kind") == tables.layout.kind)
    with store.commit() as commit:
        new_uploads = all_uploads = uploads.select(*UPLOAD_COLUMNS)
        if commit.has(tables.uploads):
            processed_uploads = commit.read(tables.uploads)
            new_uploads = stage(
                new_uploads.join(processed_uploads, "file_id", "left_anti")
            )
            all_uploads = union_by_name(processed_uploads, new_uploads)
        latest_uploads = get_latest_uploads(all_uploads).join(
            new_uploads, "file_id", "left_semi"
        )
        intake = Intake.of(select_uploads_by_id(uploads, latest_uploads))

        commit.delete(tables.lines, intake.verdicts)
        to_append = {
            tables.lines: intake.cleaned_rows(tables.layout).hint("rebalance", "year"),
            tables.quarantine: intake.faulty_files(),
            tables.uploads: new_uploads,
        }
        map_concurrently(store.spark, commit.append, to_append, to_append.values())


def summarise_sales_by_path(store: Store) -> DataFrame:
    """Return the latest file, line count and revenue for each stored sales upload path."""
    snapshot = store.snapshot()
    path_totals = (
        snapshot.read(SALES_TABLES.lines)
        .groupBy(*PATH_KEY)
        .agg(F.count("*").alias("line_count"), total("net_amount").alias("revenue"))
    )
    latest_uploads = get_latest_uploads(snapshot.read(SALES_TABLES.uploads)).drop(
        "kind"
    )
    return latest_uploads.join(path_totals, list(PATH_KEY), "left").fillna(
        0, ["line_count", "revenue"]
    )


def load_directory(uploads: DataFrame, opt_outs: DataFrame, store: Store) -> None:
    """Rebuild ``DIRECTORY`` and ``ADDRESSES`` from all current, valid contacts workbooks."""
    intake = Intake.of(
        select_current_uploads(uploads.filter(F.col("kind") == CONTACTS.kind))
    )
    contacts = stage(intake.cleaned_rows(CONTACTS))
    tables = {
        DIRECTORY: contacts.groupBy("customer_code").agg(
            first_non_empty_name(F.col("row_id")).alias("customer_name"),
            F.count_distinct("file_id").alias("files"),
        ),
        ADDRESSES: get_usable_addresses(contacts, opt_outs).select(
            "customer_code", "email"
        ),
        CONTACT_QUARANTINE: intake.faulty_files(),
    }
    with store.commit() as commit:
        map_concurrently(store.spark, commit.replace, tables, tables.values())
