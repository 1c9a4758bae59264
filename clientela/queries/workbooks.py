"""Queries that validate, load and process uploaded XLSX files and pre-decoded sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.jobs import batches, workbook_loads
from clientela.jobs.workbook_loads import ORDER_TABLES, SALES_TABLES, LineTables
from clientela.layouts import CONTACTS, ORDERS, SALES, Layout
from clientela.models.layout_recovery import recover_layouts
from clientela.operators import directory, reuploads, sheets, uploads
from clientela.operators.years import ALL_YEARS
from clientela.plans.joins import union_by_name
from clientela.queries.common import (
    LAST_YEAR,
    THIS_YEAR,
    load_opt_outs,
    open_store,
    select_output_columns,
    union_stored_results,
)
from clientela.sources.tables import SHEET_ROWS, SUPPRESSED_EMAILS, WORKBOOK_FILES

LINE_COLUMNS = ["file_id", "row_index", "year", "customer_code", "customer_name"]


def scan_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all non-blank cells of readable uploads and record unreadable uploads in the store."""
    files = uploads.filter_known_kinds(WORKBOOK_FILES.read(spark, data_dir))
    store = open_store(spark, output)
    workbook_loads.load_sheets(files, store)
    return workbook_loads.read_stored_cells(store)


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload is readable with the expected sheet and headers; report any fault."""
    validation_df = uploads.validate_uploads(
        uploads.select_all_uploads(WORKBOOK_FILES.read(spark, data_dir))
    )
    return validation_df.select(
        "file_id", "kind", "path", "fault", "sheet", "data_rows", "detail"
    )


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch, reporting all missing inputs or, if none, its first invalid file."""
    files = uploads.select_current_uploads(WORKBOOK_FILES.read(spark, data_dir))
    return uploads.batch_verdicts(uploads.validate_uploads(files)).drop(
        "detail", "first_path"
    )


def rejected_upload_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store expected and actual values for each invalid upload alongside the batch verdicts."""
    store = open_store(spark, output)
    batches.report_rejections(WORKBOOK_FILES.read(spark, data_dir), store)
    issue_columns = ["file_id", "position", "expected", "found"]
    return store.read(batches.VALIDATION_ISSUES).select(
        *issue_columns, *uploads.UPLOAD_PATH_KEY, "fault", "is_current"
    )


def reupload_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the rows added or removed by each re-upload and return a summary per customer."""
    store = open_store(spark, output)
    batches.report_reuploads(WORKBOOK_FILES.read(spark, data_dir), store)
    return select_output_columns(
        reuploads.summarize_changes_by_customer(store.read(batches.REUPLOAD_CHANGES))
    )


def load_contact_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all contacts workbooks into the stored customer directory, and return it."""
    store = open_store(spark, output)
    files = WORKBOOK_FILES.read(spark, data_dir)
    opt_outs = load_opt_outs(spark, data_dir)
    workbook_loads.load_directory(files, opt_outs, store)
    stored_dfs = map(
        store.snapshot().read, (workbook_loads.DIRECTORY, workbook_loads.ADDRESSES)
    )
    return directory.with_emails(*stored_dfs).select(
        "customer_code", "customer_name", "emails", "email_count", "files"
    )


def load_sales_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all shipment workbooks into a stored table of sales lines, and return it."""
    lines = _load_lines(spark, data_dir, output, SALES_TABLES)
    return select_output_columns(
        lines, *LINE_COLUMNS, "is_return", "amount", "shipped_at"
    )


def load_order_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all order workbooks into a stored table of open order lines, and return it."""
    lines = _load_lines(spark, data_dir, output, ORDER_TABLES)
    item_columns = ["item_code", "item_description"]
    return select_output_columns(
        lines, *LINE_COLUMNS, "order_no", "open_amount", *item_columns, "created_at"
    )


def _load_lines(
    spark: SparkSession, data_dir: str, output: str | None, tables: LineTables
) -> DataFrame:
    store = open_store(spark, output)
    workbook_loads.load_lines(WORKBOOK_FILES.read(spark, data_dir), store, tables)
    return store.read(tables.lines)


def process_workbook_batches(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the four result tables for every accepted batch, and return their union."""
    store = open_store(spark, output)
    suppressed_emails = SUPPRESSED_EMAILS.read(spark, data_dir)
    batches.process_batches(
        WORKBOOK_FILES.read(spark, data_dir), store, year, suppressed_emails
    )
    return union_stored_results(store, batches.BATCH_TABLES, "batch_id")


def switch_workbook_year(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int | None] = (THIS_YEAR, LAST_YEAR, None),
    output: str | None = None,
) -> DataFrame:
    """Decode the batches once, then publish their summaries and lists for each year in turn."""
    store = open_store(spark, output)
    suppressed_emails = SUPPRESSED_EMAILS.read(spark, data_dir)
    batches.process_batches(
        WORKBOOK_FILES.read(spark, data_dir), store, years[0], suppressed_emails
    )
    tables = {name: batches.BATCH_TABLES[name] for name in batches.YEARLY_RESULTS}
    results = []
    for year in years:
        if results:
            batches.switch_year(store, year)
        year_label = F.lit(ALL_YEARS if year is None else str(year)).alias(
            "year_filter"
        )
        results.append(
            union_stored_results(store, tables, "batch_id").select(year_label, "*")
        )
    return union_by_name(*results)


def workbooks_to_mailing_list(
    spark: SparkSession,
    data_dir: str,
    year: int | None = LAST_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Export one mailing list from all accepted batches in all three formats, and return it."""
    store = open_store(spark, output)
    suppressed_emails = SUPPRESSED_EMAILS.read(spark, data_dir)
    validated_batches = batches.examine(WORKBOOK_FILES.read(spark, data_dir))
    batches.export_combined_list(validated_batches, store, year, suppressed_emails)
    return store.read(batches.COMBINED_LIST)


def select_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each decoded workbook's sheet by name, ignoring case and surrounding whitespace."""
    selected_sheets = sheets.choose_sheets(SHEET_ROWS.read(spark, data_dir))
    return selected_sheets.select("path", "kind", "matched", "sheet", "sheet_index")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contacts workbook with no data rows and each missing required column."""
    validation_df = sheets.inspect_workbooks(
        SHEET_ROWS.read(spark, data_dir), layouts=[CONTACTS]
    )
    violations = sheets.find_header_violations(validation_df)
    return violations.select("path", F.col("expected").alias("column_name"), "fault")


def check_header_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and orders workbook headers that are not in their expected position."""
    validation_df = sheets.inspect_workbooks(
        SHEET_ROWS.read(spark, data_dir), layouts=[SALES, ORDERS]
    )
    return sheets.find_header_violations(validation_df).drop("fault")


def header_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct header layout to detect schema drift in the source exports."""
    return sheets.summarize_header_layouts(
        sheets.inspect_workbooks(SHEET_ROWS.read(spark, data_dir))
    )


def scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract contact fields from decoded workbooks by header name, regardless of position."""
    return _extract_field_cells(SHEET_ROWS.read(spark, data_dir), CONTACTS).drop("kind")


def scan_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sales and order fields from decoded workbooks by position, since headers repeat."""
    sheet_rows = SHEET_ROWS.read(spark, data_dir)
    return union_by_name(
        _extract_field_cells(sheet_rows, SALES),
        _extract_field_cells(sheet_rows, ORDERS),
    )


def _extract_field_cells(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    validation_df = sheets.inspect_workbooks(sheet_rows, layouts=[layout])
    rows = sheets.data_rows(sheet_rows, validation_df, layout)
    cells = rows.unpivot(["row_id", "path", "kind"], layout.columns, "field", "cell")
    return cells.select("row_id", "field", "path", "kind", *sheets.flatten_cell("cell"))


def recover_drifted_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a sheet, header row and column for each field of each rejected workbook."""
    return recover_layouts(SHEET_ROWS.read(spark, data_dir))
