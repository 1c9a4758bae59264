"""Decode XLSX files into rows of typed cells on the executors.

An *upload* is a row with ``file_id``, ``batch_id``, ``kind``, ``path``, ``uploaded_at`` and the
file's ``content``. Workbooks are not splittable, but the format bounds their size, and the decoder
emits their rows in small Arrow batches.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.functions.cells import (
    CELL_TYPE,
    CELL_FIELDS,
    NUMBER_LIMIT,
    WHITESPACE,
    to_utc_timestamp_ntz,
)
from clientela.sources import xlsx
from clientela.sources.filesystem import Folder
from clientela.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from clientela.sources.task_files import read_files, resolve_task_folder

cloudpickle.register_pickle_by_value(xlsx)

DECODED_COLUMNS = f"""sheet string, sheet_index int, row_index int, cells array<{CELL_TYPE}>,
    data_rows bigint, error string"""
CELLS_PER_BATCH = 50_000
SPLITS_PER_CORE = 4
XLSX_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
}
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"
FILES_PER_TRIGGER = 100_000
BATCH_ID_PATTERN = r"^[1-9][0-9]{0,17}\z"


def read_xlsx_files(
    spark: SparkSession, location: str, kind: str | None = None
) -> DataFrame:
    """Recursively read the XLSX files at ``location`` as uploads, including empty and hidden ones.

    If ``kind`` is given, all files get that kind and batch 0. Otherwise both are parsed from the
    path relative to ``location``: ``[<batch>/]<kind>/<name>.xlsx``. The batch id is the folder name
    if that is a positive integer, a negative hash for any other folder, and 0 if there is none.
    A file gets a new ``file_id`` when it changes.
    """
    root = resolve_task_folder(spark, location).path
    return _to_uploads(read_files(spark, location, ".xlsx"), root, kind)


def stream_xlsx_files(
    spark: SparkSession, location: str, kind: str | None = None
) -> DataFrame:
    """Stream uploads like :func:`read_xlsx_files`, reading each path once regardless of file age.

    Move files into ``location`` only once they are fully written. Empty files and files whose name
    starts with ``_`` or a dot are ignored.
    """
    reader = spark.readStream.schema(FILE_COLUMNS).option(
        "maxFilesPerTrigger", FILES_PER_TRIGGER
    )
    files = reader.load(
        location, "binaryFile", **XLSX_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _to_uploads(files, Folder(spark, location).uri(), kind)


def _to_uploads(files: DataFrame, root: str, kind: str | None) -> DataFrame:
    root_depth = len(list(filter(None, root.split("/"))))
    segments = F.array_remove(F.split("path", "/"), "")
    parent, grandparent = (
        F.try_element_at(segments, F.lit(index)) for index in (-2, -3)
    )
    batch_dirs = F.slice(
        segments,
        root_depth + 1,
        F.greatest(F.size(segments) - root_depth - 2, F.lit(0)),
    )
    is_numeric_batch = grandparent.rlike(BATCH_ID_PATTERN) & (F.size(batch_dirs) <= 1)
    batch_id = (
        F.when(is_numeric_batch, grandparent.cast("bigint"))
        .when(F.size(batch_dirs) > 0, F.xxhash64(batch_dirs).bitwiseOR(-(2**63)))
        .otherwise(0)
    )
    return files.select(
        F.xxhash64("path", "modificationTime", "length", F.lit(kind or "")).alias(
            "file_id"
        ),
        (F.lit(0) if kind else batch_id).cast("bigint").alias("batch_id"),
        (F.lit(kind) if kind else parent).alias("kind"),
        "path",
        to_utc_timestamp_ntz(F.col("modificationTime")).alias("uploaded_at"),
        "content",
    )


def rebalance_uploads(uploads: DataFrame) -> DataFrame:
    """Spread files across all cores. Spark sizes splits by bytes, but XLSX is costly to decode.

    A scan with only a few partitions per core is repartitioned, since some of them may be empty.
    """
    parallelism = uploads.sparkSession.sparkContext.defaultParallelism
    num_partitions = uploads.rdd.getNumPartitions()
    if num_partitions >= parallelism * SPLITS_PER_CORE:
        return uploads
    return uploads.repartition(max(parallelism, num_partitions), "file_id")


def decode(uploads: DataFrame) -> DataFrame:
    """Return one row per non-blank sheet row, with all upload columns except ``content``.

    An empty sheet produces one row without cells. An unreadable file produces a final row with
    ``error`` set, which invalidates any earlier rows from that file.
    """

    def read_sheet(
        workbook: xlsx.Workbook, sheet_index: int, upload: dict
    ) -> Iterator[tuple]:
        rows = workbook.rows(sheet_index)
        return ((*row, None) for row in chain([next(rows, (0, []))], rows))

    return _decode(uploads, read_sheet).drop("data_rows")


def decode_tables(
    uploads: DataFrame,
    sheet_names: Collection[str],
    columns: Mapping[str, Sequence[int] | None],
) -> DataFrame:
    """Like :func:`decode`, but prune rows and columns and end each sheet with a summary row.

    The summary row holds the header (the topmost non-empty row) and the number of rows below it in
    ``data_rows``. Data rows are emitted only if the upload's kind is in ``columns``, projected to
    the given cell positions (``None`` selects all). Sheets whose trimmed, upper-cased name is not
    in ``sheet_names`` are emitted as empty, with a null ``row_index``.
    """

    def has_value(cell: xlsx.Cell) -> bool:
        return cell != xlsx.BLANK_CELL and (
            cell[1] is None or abs(cell[1]) < NUMBER_LIMIT
        )

    def read_sheet(
        workbook: xlsx.Workbook, sheet_index: int, upload: dict
    ) -> Iterator[tuple]:
        rows = iter(())
        if workbook.sheets[sheet_index].strip(WHITESPACE).upper() in sheet_names:
            rows = (
                row for row in workbook.rows(sheet_index) if any(map(has_value, row[1]))
            )
        else:
            workbook.check(sheet_index)
        header = next(rows, (None, []))
        row_count = 0
        positions = columns.get(upload["kind"])
        for row_count, (row_index, cells) in enumerate(rows, 1):
            if row_index < header[0]:
                header, (row_index, cells) = (row_index, cells), header
            if positions:
                cells = [
                    cells[i] if i < len(cells) else xlsx.BLANK_CELL for i in positions
                ]
            if upload["kind"] in columns:
                yield row_index, cells, None
        yield *header, row_count

    return _decode(uploads, read_sheet)


def _decode(
    uploads: DataFrame,
    read_sheet: Callable[[xlsx.Workbook, int, dict], Iterator[tuple]],
) -> DataFrame:
    metadata = uploads.drop("content")
    metadata_columns = metadata.columns
    cell_types = pa.string(), pa.float64(), pa.timestamp("us"), pa.bool_()
    row_type = pa.list_(pa.struct(zip(CELL_FIELDS, cell_types)))

    def iter_sheet_rows(files: pa.RecordBatch) -> Iterator[tuple]:
        for file_index, upload in enumerate(files.select(metadata_columns).to_pylist()):
            # Corrupt files raise many exception types, and one bad file must not fail the rest.
            try:
                workbook = xlsx.Workbook(files["content"][file_index].as_py() or b"")
                for sheet_index, sheet_name in enumerate(workbook.sheets):
                    for row in read_sheet(workbook, sheet_index, upload):
                        yield file_index, sheet_name, sheet_index, *row, None
            except MemoryError:
                raise
            except Exception as error:
                yield file_index, None, None, None, [], None, f"{type(error).__name__}: {error}"

    def chunk_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        chunk, size = [], 0
        for row in rows:
            *_, cells, _, _ = row
            chunk.append(row)
            size += len(cells) + 1
            if size >= CELLS_PER_BATCH:
                yield chunk
                chunk, size = [], 0
        if chunk:
            yield chunk

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for chunk in chunk_rows(iter_sheet_rows(files)):
                (
                    file_indexes,
                    names,
                    sheet_indexes,
                    row_indexes,
                    cells,
                    counts,
                    errors,
                ) = zip(*chunk)
                row_metadata = files.select(metadata_columns).take(list(file_indexes))
                yield pa.record_batch(
                    {
                        **dict(zip(metadata_columns, row_metadata.columns)),
                        "sheet": pa.array(names, pa.string()),
                        "sheet_index": pa.array(sheet_indexes, pa.int32()),
                        "row_index": pa.array(row_indexes, pa.int32()),
                        "cells": pa.array(cells, row_type),
                        "data_rows": pa.array(counts, pa.int64()),
                        "error": pa.array(errors, pa.string()),
                    }
                )

    return uploads.mapInArrow(
        decode_batches, f"{metadata.schema.toDDL()}, {DECODED_COLUMNS}"
    )
