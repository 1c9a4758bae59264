"""Row-level change detection for re-uploaded workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.measures import total
from clientela.layouts import CONTACTS, ORDERS, SALES
from clientela.operators import cleansing
from clientela.operators.sheets import NO_FAULT
from clientela.operators.uploads import (
    UPLOAD_PATH_KEY,
    UPLOAD_COLUMNS,
    Intake,
    select_uploads_by_id,
    get_latest_uploads,
)
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.ordering import add_running_totals
from clientela.plans.staging import stage

COMPARISON_KEY = ["file_id", "previous_file_id", *UPLOAD_PATH_KEY]


def diff_uploads(uploads: DataFrame) -> DataFrame:
    """Diff each valid upload against the previous valid upload of the same path.

    Rows are compared as parsed, ignoring order. ``copies`` is the change in a row's occurrence
    count, and is negative for removed rows. Paths with a single upload are not decoded.
    """
    reuploaded_paths = (
        get_latest_uploads(uploads)
        .filter(F.col("uploads") > 1)
        .select(*UPLOAD_PATH_KEY)
    )
    versions = lookup_join(
        uploads.select(*UPLOAD_COLUMNS), reuploaded_paths, UPLOAD_PATH_KEY, "left_semi"
    )
    intake = Intake.of(select_uploads_by_id(uploads, versions))

    valid_uploads = intake.verdicts.filter(F.col("fault") == NO_FAULT).select(
        *UPLOAD_COLUMNS
    )
    numbered = add_running_totals(
        valid_uploads, UPLOAD_PATH_KEY, ["uploaded_at", "file_id"], turn=F.lit(1)
    )
    previous = numbered.select(
        *UPLOAD_PATH_KEY,
        (F.col("turn") + 1).alias("turn"),
        F.col("file_id").alias("previous_file_id")
    )
    pairs = stage(
        numbered.join(previous, [*UPLOAD_PATH_KEY, "turn"]).select(*COMPARISON_KEY)
    )
    signed_versions = union_by_name(
        pairs.withColumns({"source_id": F.col("file_id"), "sign": F.lit(1)}),
        pairs.withColumns({"source_id": F.col("previous_file_id"), "sign": F.lit(-1)}),
    )
    rows = _union_parsed_rows(intake).withColumnRenamed("file_id", "source_id")
    return (
        lookup_join(rows, signed_versions, ["source_id"])
        .groupBy(*COMPARISON_KEY, *rows.drop("source_id").columns)
        .agg(F.sum("sign").alias("copies"))
        .filter(F.col("copies") != 0)
    )


def summarize_changes_by_customer(changes: DataFrame) -> DataFrame:
    """Sum rows added, rows removed and amount change per upload and customer.

    ``changes`` is the output of :func:`diff_uploads`.
    """
    count_delta = F.col("copies")
    return changes.groupBy("file_id", "customer_code", *COMPARISON_KEY[1:]).agg(
        total(count_delta, count_delta > 0).alias("rows_added"),
        total(-count_delta, count_delta < 0).alias("rows_removed"),
        total(count_delta * F.coalesce("net_amount", "open_amount")).alias(
            "amount_change"
        ),
    )


def _union_parsed_rows(intake: Intake) -> DataFrame:
    """Union all contacts, sales lines and open lines, keeping ``file_id`` and the parsed fields."""
    shipments = cleansing.filter_rows_with_customer(
        cleansing.parse_shipments(intake.raw_rows(SALES))
    )
    contacts, orders = map(intake.cleaned_rows, (CONTACTS, ORDERS))
    rows = union_by_name(contacts, cleansing.sign_returns(shipments), orders)
    return rows.drop("path", "batch_id", "row_index", "row_id", "year_source")
