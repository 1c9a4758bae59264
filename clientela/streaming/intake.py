"""Ingest uploaded workbooks: validate each file, then store its rows or quarantine it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientela.functions.measures import total
from clientela.layouts import LAYOUTS
from clientela.operators.sheets import NO_FAULT
from clientela.operators.uploads import UPLOAD_COLUMNS, Intake, select_all_uploads
from clientela.plans.joins import union_by_name
from clientela.plans.staging import map_concurrently
from clientela.sources.store import Commit, Store, Table
from clientela.streaming import sink

RECEIVED_FILES = Table("received_files")
QUARANTINED_FILES = Table("quarantined_files")
ROW_TABLES = {layout.kind: Table(f"received_{layout.kind}") for layout in LAYOUTS}


def stream_workbooks(
    uploads: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append cleaned rows to their kind's table, and invalid uploads to ``QUARANTINED_FILES``."""
    return sink.start(uploads, store, RECEIVED_FILES.name, _ingest_uploads, every)


def _ingest_uploads(commit: Commit, uploads: DataFrame) -> None:
    intake = Intake.of(select_all_uploads(uploads))
    outputs = {
        ROW_TABLES[layout.kind]: intake.cleaned_rows(layout) for layout in LAYOUTS
    }
    outputs[QUARANTINED_FILES] = intake.faulty_files()
    outputs[RECEIVED_FILES] = intake.verdicts.select(
        *UPLOAD_COLUMNS, "fault", "data_rows"
    )
    map_concurrently(commit.spark, commit.append, outputs, outputs.values())


def build_intake_report(store: Store) -> DataFrame:
    """Return each upload's validation error, stored and dropped row counts, and stored amount."""
    snapshot = store.snapshot()
    rows_by_kind = {kind: snapshot.read(table) for kind, table in ROW_TABLES.items()}
    file_totals = (
        union_by_name(
            rows_by_kind["contacts"].select("file_id"),
            rows_by_kind["sales"].select(
                "file_id", F.col("net_amount").alias("amount")
            ),
            rows_by_kind["orders"].select(
                "file_id", F.col("open_amount").alias("amount")
            ),
        )
        .groupBy("file_id")
        .agg(F.count("*").alias("rows_kept"), total("amount").alias("amount"))
    )
    files = snapshot.read(RECEIVED_FILES).join(file_totals, "file_id", "left")
    rows_dropped = F.when(
        F.col("fault") == NO_FAULT, F.col("data_rows") - F.col("rows_kept")
    ).otherwise(0)
    return files.fillna(0, ["rows_kept", "amount"]).select(
        "file_id",
        "kind",
        "fault",
        "rows_kept",
        rows_dropped.alias("rows_dropped"),
        "amount",
    )
