"""End-to-end pipeline for uploaded workbooks. A batch is processed only if all its files are valid.

Cleaned rows from accepted batches are stored, so switching year does not require the workbooks.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.jobs.lists import export_list
from clientela.jobs.publish import RESULT_COLUMNS, InputError, build_results
from clientela.operators import sheets
from clientela.operators.cleansing import Records
from clientela.operators.mailing import LIST_COLUMNS, mailing_list
from clientela.operators.reuploads import diff_uploads
from clientela.operators.uploads import (
    UPLOAD_COLUMNS,
    Intake,
    select_all_uploads,
    batch_verdicts,
    select_current_uploads,
    get_latest_uploads,
    validate_uploads,
)
from clientela.plans.staging import map_concurrently, stage
from clientela.sources.store import Commit, Snapshot, Store, Table

BATCH_KEY = ("batch_id",)
BATCH_STATUSES = Table("batch_verdicts", key=BATCH_KEY)
VALIDATION_ISSUES = Table("batch_findings", key=BATCH_KEY)
BATCH_TABLES = {name: Table(f"batch_{name}", key=BATCH_KEY) for name in RESULT_COLUMNS}
YEARLY_RESULTS = ("sales", "backlog", "list")
CLEANED_TABLES = tuple(
    Table(f"batch_{n}", key=BATCH_KEY)
    for n in ("contacts", "sales_lines", "open_lines")
)
OPT_OUTS = Table("batch_opt_outs")
COMBINED_LIST = Table("pooled_list")
REUPLOAD_CHANGES = Table("reupload_changes")


class ValidatedUploads(NamedTuple):
    """The parsed current uploads and each batch's validation status, prior to publishing."""

    intake: Intake
    verdicts: DataFrame


def examine(uploads: DataFrame) -> ValidatedUploads:
    """Parse and validate the current uploads."""
    intake = Intake.of(select_current_uploads(uploads))
    return ValidatedUploads(intake, stage(batch_verdicts(intake.verdicts)))


def process_batches(
    uploads: DataFrame,
    store: Store,
    year: int | None = None,
    suppressed_emails: DataFrame | None = None,
) -> ValidatedUploads:
    """Publish results for accepted batches, and only the status and issues for rejected ones.

    All batches are computed together, keyed by ``batch_id``, and written in a single commit. Stored
    rows for these batches are overwritten; other batches are unchanged. If ``suppressed_emails`` is
    omitted, the previous run's suppression list still applies.
    """
    validated = examine(uploads)
    with store.commit() as commit:

        def replace_batches(table: Table, df: DataFrame) -> DataFrame:
            if table == OPT_OUTS:
                return commit.replace(table, df)
            commit.delete(table, validated.verdicts)
            return commit.append(table, df)

        records = _write_validated_batches(
            commit, validated, suppressed_emails, replace_batches
        )
        results = build_results(records, year, BATCH_KEY)
        map_concurrently(
            store.spark,
            replace_batches,
            map(BATCH_TABLES.get, results),
            results.values(),
        )
    return validated


def switch_year(store: Store, year: int | None) -> None:
    """Atomically rebuild every stored batch's sales, backlog and mailing list for ``year``."""
    with store.commit() as commit:
        results = build_results(stored_records(commit), year, BATCH_KEY)
        outputs = {BATCH_TABLES[name]: results[name] for name in YEARLY_RESULTS}
        map_concurrently(store.spark, commit.replace, outputs, outputs.values())


def export_combined_list(
    validated: ValidatedUploads,
    store: Store,
    year: int | None = None,
    suppressed_emails: DataFrame | None = None,
) -> dict[str, str]:
    """Publish and export one mailing list from all accepted batches, and return the export folders.

    ``BATCH_STATUSES`` and ``VALIDATION_ISSUES`` record which batches were rejected and why.
    """
    with store.commit() as commit:
        records = _write_validated_batches(
            commit, validated, suppressed_emails, commit.replace
        )
        entries = stage(mailing_list(records.of_year(year)))
        commit.replace(COMBINED_LIST, entries.select(*LIST_COLUMNS))
        return export_list(entries, commit)


def stored_records(snapshot: Snapshot) -> Records:
    """Read the cleaned records of all accepted batches from the snapshot."""
    if not snapshot.has(OPT_OUTS):
        raise InputError("nothing has been published there yet")
    return Records(*map(snapshot.read, (*CLEANED_TABLES, OPT_OUTS)))


def report_rejections(uploads: DataFrame, store: Store) -> None:
    """Overwrite ``BATCH_STATUSES`` and ``VALIDATION_ISSUES``.

    Validation issues are reported for superseded uploads as well as current ones.
    """
    current_files = get_latest_uploads(uploads).select(
        "file_id", F.lit(True).alias("is_current")
    )
    file_statuses = validate_uploads(select_all_uploads(uploads)).join(
        current_files, "file_id", "left"
    )
    file_statuses = stage(file_statuses.fillna({"is_current": False}))
    with store.commit() as commit:
        commit.replace(
            BATCH_STATUSES, batch_verdicts(file_statuses.filter("is_current"))
        )
        commit.replace(
            VALIDATION_ISSUES,
            sheets.findings(file_statuses, [*UPLOAD_COLUMNS, "is_current"]),
        )


def report_reuploads(uploads: DataFrame, store: Store) -> None:
    """Overwrite ``REUPLOAD_CHANGES`` with the rows that each re-upload added or removed."""
    with store.commit() as commit:
        commit.replace(REUPLOAD_CHANGES, diff_uploads(uploads))


def _write_validated_batches(
    commit: Commit,
    validated: ValidatedUploads,
    suppressed_emails: DataFrame | None,
    write_table: Callable[[Table, DataFrame], DataFrame],
) -> Records:
    """Write batch statuses, validation issues and accepted records, and return those records."""
    intake, batch_statuses = validated
    records = intake.of_accepted(batch_statuses).records(suppressed_emails)
    file_statuses = intake.verdicts.withColumn("is_current", F.lit(True))
    outputs = dict(zip(CLEANED_TABLES, records))
    outputs |= {
        BATCH_STATUSES: batch_statuses,
        VALIDATION_ISSUES: sheets.findings(
            file_statuses, [*UPLOAD_COLUMNS, "is_current"]
        ),
    }
    if suppressed_emails is not None or not commit.has(OPT_OUTS):
        outputs[OPT_OUTS] = records.opt_outs.select("email")
    written_dfs = map_concurrently(commit.spark, write_table, outputs, outputs.values())
    return Records(*written_dfs[: len(CLEANED_TABLES)], commit.read(OPT_OUTS))
