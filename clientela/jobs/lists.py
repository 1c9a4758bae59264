"""Publish, export and maintain mailing lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.jobs.publish import MAILING_LIST, OPT_OUTS
from clientela.operators.cleansing import Records
from clientela.operators.mailing import ITALIAN_COLLATION, LIST_COLUMNS, mailing_list
from clientela.operators.reports import LIST_HEADINGS, format_mailing_report
from clientela.operators.years import build_mailing_lists_by_year
from clientela.plans.joins import lookup_join
from clientela.plans.staging import stage
from clientela.sources import exports
from clientela.sources.store import Commit, Store, Table

REMOVALS = Table("removals")
YEARLY_LISTS = Table("yearly_lists", key=("year",), partition_by=("year",))
EXPORTS = {name: Table(name) for name in ("csv", "xlsx", "txt")}

# The name of the sheet in an exported workbook.
LIST_SHEET = "MailList"


def export_list(
    entries: DataFrame,
    commit: Commit,
    formats: Sequence[str] = tuple(EXPORTS),
    collation: str = ITALIAN_COLLATION,
) -> dict[str, str]:
    """Overwrite the mailing list exports and return the output folder for each format."""
    report = format_mailing_report(entries, collation)
    if len(formats) > 1:
        report = stage(report)
    folders = {
        file_format: commit.new_folder(EXPORTS[file_format]) for file_format in formats
    }
    if "csv" in folders:
        exports.write_csv(report, folders["csv"], LIST_HEADINGS)
    if "xlsx" in folders:
        exports.write_xlsx(report, folders["xlsx"], LIST_HEADINGS, LIST_SHEET)
    if "txt" in folders:
        exports.write_txt(report.select("email"), folders["txt"])
    return folders


def export_mailing_list(
    records: Records,
    store: Store,
    formats: Sequence[str] = tuple(EXPORTS),
    year: int | None = None,
) -> dict[str, str]:
    """Build and export the list for ``year``, and return the output folder for each format."""
    with store.commit() as commit:
        return export_list(mailing_list(records.of_year(year)), commit, formats)


def publish_list(records: Records, store: Store) -> None:
    """Overwrite ``MAILING_LIST`` with the list built from ``records`` and reset ``REMOVALS``."""
    with store.commit() as commit:
        commit.replace(MAILING_LIST, mailing_list(records).select(*LIST_COLUMNS))
        commit.forget(REMOVALS)


def apply_opt_outs(opt_outs: DataFrame, store: Store) -> None:
    """Delete opted-out addresses from ``MAILING_LIST`` and log the rows in ``REMOVALS``.

    Only rows still on the list are affected, so the operation is idempotent. If the store holds
    cleaned records for building future lists, the opt-outs are also appended to ``OPT_OUTS``.
    """
    earliest_opt_outs = opt_outs.groupBy("email").agg(
        F.min("added_at").alias("removed_at")
    )
    with store.commit() as commit:
        removed_entries = stage(
            lookup_join(commit.read(MAILING_LIST), earliest_opt_outs, ["email"])
        )
        commit.delete(MAILING_LIST, removed_entries)
        commit.append(REMOVALS, removed_entries)
        if commit.has(OPT_OUTS):
            new_opt_outs = earliest_opt_outs.select("email").join(
                commit.read(OPT_OUTS), "email", "left_anti"
            )
            commit.append(OPT_OUTS, new_opt_outs)


def publish_yearly_lists(records: Records, store: Store) -> None:
    """Overwrite ``YEARLY_LISTS`` with every year's mailing list, partitioned by year."""
    with store.commit() as commit:
        commit.replace(YEARLY_LISTS, _build_yearly_lists(records))


def refresh_yearly_list(records: Records, store: Store, year: int) -> None:
    """Overwrite only the ``year`` partition of ``YEARLY_LISTS``, even if the new list is empty."""
    with store.commit() as commit:
        commit.delete(
            YEARLY_LISTS, store.spark.sql("SELECT int(:year) AS year", {"year": year})
        )
        commit.append(YEARLY_LISTS, _build_yearly_lists(records.of_year(year)))


def _build_yearly_lists(records: Records) -> DataFrame:
    """Build the mailing list for each year.

    Rebalances by year so that a small year produces one file and a large one is split across tasks.
    """
    return (
        build_mailing_lists_by_year(records)
        .select("year", *LIST_COLUMNS)
        .hint("rebalance", "year")
    )
