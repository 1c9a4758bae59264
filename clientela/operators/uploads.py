"""Decode, validate and clean uploaded XLSX files.

A *batch* is the set of files for one run. A file can be re-uploaded under the same batch, kind and
path; the latest upload is the *current* one.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.layouts import CONTACTS, KINDS, LAYOUTS, ORDERS, SALES, Layout
from clientela.operators import sheets
from clientela.operators.cleansing import CLEANERS, Records
from clientela.plans.joins import BROADCAST_KEYS, lookup_join
from clientela.plans.staging import stage, stage_as_table
from clientela.sources import workbooks

UPLOAD_COLUMNS = ["file_id", "batch_id", "kind", "path", "uploaded_at"]
UPLOAD_PATH_KEY = ["batch_id", "kind", "path"]
ACCEPTED = "accepted"
TABS = "tabs"


class UploadSelection(NamedTuple):
    """The ``files`` to decode, and optional ``ignored`` file ids to exclude after decoding."""

    files: DataFrame
    ignored: DataFrame | None = None


def filter_known_kinds(uploads: DataFrame) -> DataFrame:
    """Keep the uploads whose kind has a layout and rebalance them for decoding."""
    return workbooks.rebalance_uploads(uploads.filter(F.col("kind").isin(KINDS)))


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the number of ``uploads`` and the latest ``file_id`` per batch, kind and path."""
    latest_id = F.max(F.struct("uploaded_at", "file_id"))["file_id"]
    return uploads.groupBy(*UPLOAD_PATH_KEY).agg(
        F.count("*").alias("uploads"), latest_id.alias("file_id")
    )


def select_all_uploads(uploads: DataFrame) -> UploadSelection:
    """Select all uploads of known kinds, including superseded ones."""
    return UploadSelection(filter_known_kinds(uploads))


def select_current_uploads(uploads: DataFrame) -> UploadSelection:
    """Select the current uploads of known kinds."""
    return select_uploads_by_id(uploads, get_latest_uploads(uploads))


def select_uploads_by_id(
    uploads: DataFrame, selected_ids: DataFrame
) -> UploadSelection:
    """Select the uploads whose ``file_id`` is in ``selected_ids``, avoiding a shuffle join.

    A range filter on the ids prunes the scan. The selected or the excluded ids, whichever are
    fewer, are then broadcast so that the join does not shuffle file content. If both sets are too
    large to broadcast, all files in the range are decoded and the excluded ones dropped afterwards.
    """
    flags = selected_ids.select("file_id", F.lit(True).alias("is_chosen"))
    ids = stage(uploads.select("file_id").join(flags, "file_id", "left"))
    is_selected = F.col("is_chosen").isNotNull()
    file_id = F.col("file_id")
    bounds = (agg_fn(F.when(is_selected, file_id)) for agg_fn in (F.min, F.max))
    counts = F.count_if(is_selected), F.count_if(~is_selected)
    n_selected, n_excluded, *id_range = ids.agg(*counts, *bounds).first()
    files = filter_known_kinds(uploads.filter(file_id.between(*id_range)))
    if min(n_selected, n_excluded) > BROADCAST_KEYS:
        return UploadSelection(files, ids.filter(~is_selected))
    id_filter, how = (
        (is_selected, "left_semi")
        if n_selected < n_excluded
        else (~is_selected, "left_anti")
    )
    return UploadSelection(
        files.join(F.broadcast(ids.filter(id_filter)), "file_id", how)
    )


def validate_uploads(selection: UploadSelection) -> DataFrame:
    """Return a validation result per upload, in one pass where the decoder emits no data rows."""
    return _validate_sheets(_decode_selection(selection, ()), selection)


def _decode_selection(
    selection: UploadSelection, layouts_to_load: Sequence[Layout]
) -> DataFrame:
    columns_by_kind = {
        layout.kind: (
            [field.position for field in layout.fields] if layout.by_position else None
        )
        for layout in layouts_to_load
    }
    files = selection.files.select(*UPLOAD_COLUMNS, "content")
    decoded = workbooks.decode_tables(
        files, {layout.sheet for layout in LAYOUTS}, columns_by_kind
    )
    return decoded.withColumn("row_id", F.col("row_index"))


def _validate_sheets(
    sheet_metadata: DataFrame, selection: UploadSelection
) -> DataFrame:
    if selection.ignored is not None:
        sheet_metadata = sheet_metadata.join(selection.ignored, "file_id", "left_anti")
    return sheets.inspect_workbooks(sheet_metadata, UPLOAD_COLUMNS)


def batch_verdicts(verdicts: DataFrame) -> DataFrame:
    """Determine whether each batch can run from the validation results of its current files.

    A batch is ``missing_input`` unless it has a readable file of every kind. Otherwise it is
    ``faulty`` if any file failed validation, and the first fault by kind, then path, is reported.
    """
    fault = F.col("fault")
    missing_kinds = F.col("missing_kinds")
    first_fault = F.col("first_fault")
    is_readable = fault != "unreadable"
    missing = (
        F.when(~F.bool_or((F.col("kind") == k) & is_readable), k) for k in sorted(KINDS)
    )
    kind_rank = F.array_position(F.lit(KINDS), F.col("kind"))
    fault_info = F.struct(
        kind_rank, "path", "fault", F.coalesce("error", "detail").alias("detail")
    )
    batches = verdicts.groupBy("batch_id").agg(
        F.count("*").alias("files"),
        F.min("path").alias("first_path"),
        F.concat_ws(", ", *missing).alias("missing_kinds"),
        F.min(F.when(fault != sheets.NO_FAULT, fault_info)).alias("first_fault"),
    )
    verdict = (
        F.when(missing_kinds != "", "missing_input")
        .when(first_fault.isNotNull(), "faulty")
        .otherwise(ACCEPTED)
    )
    return batches.select(
        "batch_id",
        "files",
        verdict.alias("verdict"),
        "missing_kinds",
        F.when(missing_kinds == "", first_fault["path"]).alias("fault_path"),
        F.when(missing_kinds == "", first_fault["fault"]).alias("fault"),
        F.when(missing_kinds == "", first_fault["detail"]).alias("detail"),
        "first_path",
    )


@dataclass(frozen=True)
class Intake:
    """Decoded uploads and their validation results, staged so that decoding runs only once."""

    sheet_rows: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(cls, selection: UploadSelection) -> "Intake":
        """Decode and validate uploads, staging the required cells partitioned by kind."""
        metadata_partition = F.when(
            F.col("row_index").isNull() | F.col("data_rows").isNotNull(), TABS
        )
        decoded = _decode_selection(selection, LAYOUTS).withColumn(
            "part", F.coalesce(metadata_partition, "kind")
        )
        decoded = stage_as_table(decoded, "part")
        return cls(
            decoded,
            stage(_validate_sheets(decoded.filter(F.col("part") == TABS), selection)),
        )

    def of_accepted(self, batches: DataFrame) -> "Intake":
        """Return a copy restricted to the files in batches accepted by :func:`batch_verdicts`."""
        accepted = batches.filter(F.col("verdict") == ACCEPTED)
        return replace(
            self,
            verdicts=lookup_join(self.verdicts, accepted, ["batch_id"], "left_semi"),
        )

    def faulty_files(self) -> DataFrame:
        """Return the uploads that failed validation, with the fault and expected/found values."""
        file_cols = [*UPLOAD_COLUMNS, "detail", "error"]
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("position", "expected", "found"))
        )
        by_file = sheets.findings(self.verdicts, file_cols).groupBy(*file_cols, "fault")
        return by_file.agg(sorted_findings.alias("findings"))

    def raw_rows(self, layout: Layout) -> DataFrame:
        """Return the data rows from the valid files of one kind.

        ``row_id`` orders them by path, batch and sheet row.
        """
        kind_rows = self.sheet_rows.filter(F.col("part") == layout.kind)
        df = sheets.data_rows(
            kind_rows, self.verdicts, layout.without_gaps(), ["file_id"]
        )
        sort_cols = ["path", "batch_id", "row_index"]
        return df.select(
            "file_id", *sort_cols, F.struct(*sort_cols).alias("row_id"), *layout.columns
        )

    def cleaned_rows(self, layout: Layout) -> DataFrame:
        """Clean :meth:`raw_rows` into contacts, sales lines or open order lines."""
        return CLEANERS[layout.kind](self.raw_rows(layout))

    def records(self, suppressed_emails: DataFrame | None) -> Records:
        """Return the cleaned contacts, sales and orders."""
        raw_dfs = map(self.raw_rows, (CONTACTS, SALES, ORDERS))
        return Records.from_raw(*raw_dfs, suppressed_emails)
