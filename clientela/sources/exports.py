"""Export DataFrames of strings as CSV, XLSX or plain text, and read the exports back.

Each partition is written to a separate file, and the output folder must not already exist. If the
input is sorted, reading the files in name order preserves the sort order.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.plans.ordering import number_rows
from clientela.sources import workbooks, xlsx
from clientela.sources.filesystem import Folder
from clientela.sources.task_files import (
    Batches,
    TaskFolder,
    resolve_task_folder,
    write_files,
)

BYTE_ORDER_MARK = "\ufeff"
XLSX_NAME_TEMPLATE = "part-{:06d}-{:04d}.xlsx"


def write_csv(df: DataFrame, folder: str, headers: Sequence[str]) -> None:
    """Write RFC 4180 CSV files, each with a header and the BOM that spreadsheets expect."""
    # The writer puts a CR before every LF, even after a CR, so normalize line endings to LF first.
    _normalize_line_endings(df).toDF(
        BYTE_ORDER_MARK + headers[0], *headers[1:]
    ).write.save(
        folder,
        format="csv",
        header=True,
        lineSep="\r\n",
        escape='"',
        # A leading comment character forces quoting, so use one that requires quoting anyway.
        comment='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_csv`, normalizing line endings within fields to LF."""
    schema = ", ".join(f"{name} string" for name in columns)
    df = spark.read.csv(folder, schema, header=True, multiLine=True, escape='"')
    return _normalize_line_endings(df.fillna(""))


def _normalize_line_endings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.regexp_replace(name, "\r\n?", "\n") for name in df.columns}
    )


def write_txt(lines: DataFrame, folder: str) -> None:
    """Write a single column as LF-terminated UTF-8 lines, with no header, BOM or quoting."""
    lines.write.text(folder, lineSep="\n")


def read_txt(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read the output of :func:`write_txt`, adding each line's ``position`` across all files."""
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("value").alias(column),
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    return number_rows(lines, ["file_name", "file_block_start", "line"]).select(
        "position", column
    )


def write_xlsx(
    df: DataFrame,
    folder: str,
    headers: Sequence[str],
    sheet: str,
    rows_per_file: int = xlsx.MAX_ROWS - 1,
) -> None:
    """Write single-sheet workbooks, each with a header and at most ``rows_per_file`` data rows.

    An empty DataFrame produces one header-only workbook.
    """

    def write_temp_file(target: TaskFolder, records: Iterator[Sequence[str]]) -> str:
        temp_name, stream = target.create_draft()
        with stream:
            xlsx.write_workbook(stream, sheet, chain([headers], records))
        return temp_name

    def write_partition(target: TaskFolder, batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        records = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for file_index, first in enumerate(records):
            temp_name = write_temp_file(
                target, chain([first], islice(records, rows_per_file - 1))
            )
            final_name = XLSX_NAME_TEMPLATE.format(partition_id, file_index)
            yield pa.record_batch({"draft": [temp_name], "name": [final_name]})

    spark = df.sparkSession
    if write_files(df.fillna(""), folder, write_partition).isEmpty():
        temp_name = write_temp_file(resolve_task_folder(spark, folder), iter(()))
        Folder(spark, folder).rename(temp_name, XLSX_NAME_TEMPLATE.format(0, 0))


def read_xlsx(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of :func:`write_xlsx`, skipping header rows."""
    files = spark.read.load(folder, "binaryFile").select("path", "content")
    is_corrupt = F.col("error").isNotNull()
    decode_error = F.raise_error(F.concat_ws(": ", "path", "error"))
    data_rows = workbooks.decode(files).filter(
        F.when(is_corrupt, decode_error).otherwise(F.col("row_index") > 0)
    )
    return data_rows.select(
        *(
            F.get("cells", index)["text"].alias(name)
            for index, name in enumerate(columns)
        )
    )
