"""Raw input tables, stored in a single data directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.functions.cells import CELL_TYPE, to_utc_timestamp_ntz

# Approximate input limit per micro-batch, so a stream with a large backlog commits incrementally.
BATCH_MEGABYTES = 65_536
# By default a file stream silently skips new files modified over a week before the newest one, and
# moving or copying a file often preserves its modification time.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


@dataclass(frozen=True)
class RawTable:
    """An input table with a declared schema. It may be one Parquet file or a folder of them."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_megabytes: int = BATCH_MEGABYTES
    ) -> DataFrame:
        """Read the table as a file stream, in micro-batches of about ``batch_megabytes``."""
        # A file stream requires a directory unless its path is a glob, hence the braces.
        pattern = f"{data_dir}/{{{self.name}}}.parquet"
        reader = spark.readStream.schema(self.schema).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.option("maxBytesPerTrigger", batch_megabytes * 2**20).parquet(
            pattern
        )


SHIPMENT_ROWS = RawTable(
    "shipment_rows",
    f"""row_id bigint, ship_year {CELL_TYPE}, ship_type string, ship_date {CELL_TYPE}, customer_code {CELL_TYPE},
    customer_name string, item_code {CELL_TYPE}, item_description string, quantity {CELL_TYPE},
    amount {CELL_TYPE}, received_at timestamp_ntz""",
)
ORDER_ROWS = RawTable(
    "order_rows",
    f"""row_id bigint, order_year {CELL_TYPE}, order_no {CELL_TYPE}, order_date {CELL_TYPE}, customer_code {CELL_TYPE},
    customer_name string, item_code {CELL_TYPE}, item_description string, open_qty {CELL_TYPE},
    open_amount {CELL_TYPE}, received_at timestamp_ntz""",
)
CONTACT_ROWS = RawTable(
    "contact_rows",
    f"""row_id bigint, customer_code {CELL_TYPE}, customer_name string, email string,
    received_at timestamp_ntz""",
)
SUPPRESSED_EMAILS = RawTable(
    "suppressed_emails", "email string, added_at timestamp_ntz"
)
WORKBOOK_FILES = RawTable(
    "workbook_files",
    """file_id bigint, batch_id bigint, kind string, path string, uploaded_at timestamp_ntz,
    content binary""",
)
SHEET_ROWS = RawTable(
    "sheet_rows",
    f"""row_id bigint, path string, kind string, sheet string, sheet_index int, row_index int,
    cells array<{CELL_TYPE}>""",
)
# The four source tables for a mailing list.
RECORD_TABLES = (CONTACT_ROWS, SHIPMENT_ROWS, ORDER_ROWS, SUPPRESSED_EMAILS)


def read_suppression_list(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table with an ``email`` column, or a ``.txt`` file with one address per line.

    If the ``added_at`` column is missing, it defaults to the source file's modification time.
    """
    is_text = location.lower().endswith(".txt")
    df = spark.read.load(location, "text" if is_text else "parquet")
    if "added_at" not in df.columns:
        modified_at = F.col("_metadata.file_modification_time")
        df = df.withColumn("added_at", to_utc_timestamp_ntz(modified_at))
    return df.withColumnRenamed("value", "email") if is_text else df
