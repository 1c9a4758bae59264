"""Sales, backlog and mailing lists from ERP exports."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.jobs import (
    batches,
    incremental,
    list_history,
    lists,
    publish,
    workbook_loads,
)
from clientela.jobs.publish import InputError, require_inputs
from clientela.layouts import CONTACTS, KINDS
from clientela.operators.cleansing import Records, parse_opt_outs
from clientela.operators.sheets import findings
from clientela.operators.uploads import ACCEPTED
from clientela.plans.joins import union_by_name
from clientela.queries import named_queries
from clientela.session import build_session
from clientela.sources import tables, workbooks
from clientela.sources.store import Store, StoreError, Table
from clientela.streaming import intake, mailing, summaries

MAX_DISPLAY_ROWS = 20
MERGE_JOBS = {
    "sales": incremental.merge_sales_load,
    "contacts": incremental.merge_contact_load,
}
# Maps each streaming job name to its function and input tables.
STREAMING_JOBS = {
    "sales": (summaries.stream_sales, [tables.SHIPMENT_ROWS]),
    "backlog": (summaries.stream_backlog, [tables.ORDER_ROWS]),
    "daily-revenue": (summaries.stream_daily_revenue, [tables.SHIPMENT_ROWS]),
    "workbooks": (intake.stream_workbooks, [tables.WORKBOOK_FILES]),
    "mailing-list": (mailing.stream_mailing_list, tables.RECORD_TABLES),
}

PARSER = ArgumentParser(prog="clientela", description=__doc__)
COMMANDS = PARSER.add_subparsers(required=True, metavar="command")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 on an input or store error."""
    args = PARSER.parse_args(argv)
    try:
        args.run(spark or build_session(), args)
    except (InputError, StoreError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def command(name: str, *option_sets: dict[str, dict]) -> Callable:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def register(handler: Callable[[SparkSession, Namespace], None]) -> Callable:
        parser = COMMANDS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for options in option_sets:
            for option, kwargs in options.items():
                parser.add_argument(option, **kwargs)
        return handler

    return register


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    for parse in (int, float, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(raw_value)
    return name, None if raw_value == "all" else raw_value


OUTPUT_ARG = {"--output": {"required": True, "help": "folder of the published results"}}
DATA = {"--data": {"required": True, "help": "folder of the raw tables"}}
YEAR_ARG = {"--year": {"type": int, "help": "booking year; all years if left out"}}
SUPPRESSION_LIST_ARG = {
    "--suppressed": {"help": "addresses not to mail: a Parquet table or a .txt file"}
}
TRIGGER_INTERVAL_ARG = {
    "--every": {"help": "such as '5 minutes'; without it, catch up and end"}
}
TABLE_ARG = {"table": {"help": "name of a published table or export"}}
RAW_TABLE_ARGS = {
    f"--{kind}": {"help": f"Parquet table of the raw {kind} rows"} for kind in KINDS
}
WORKBOOK_ARGS = {
    "--uploads": {"help": "Parquet table of uploaded files"},
    "--folder": {"help": "folder of [<batch>/]<kind>/*.xlsx"},
    **{
        f"--{kind}": {"help": f"{kind} workbook, or a folder of them"} for kind in KINDS
    },
}


@command("mailing-list", WORKBOOK_ARGS, SUPPRESSION_LIST_ARG, YEAR_ARG, OUTPUT_ARG)
def _cmd_mailing_list(spark: SparkSession, args: Namespace) -> None:
    """Export a combined mailing list from all accepted workbook batches as CSV, XLSX and text."""
    store = Store(spark, args.output)
    uploads = _load_uploads(spark, args, KINDS)
    suppressed_emails = _read_suppressed_emails(spark, args)
    validated = batches.examine(uploads)
    _report_rejected_batches(validated)
    _print_folders(
        batches.export_combined_list(validated, store, args.year, suppressed_emails)
    )


@command("batches", WORKBOOK_ARGS, SUPPRESSION_LIST_ARG, YEAR_ARG, OUTPUT_ARG)
def _cmd_batches(spark: SparkSession, args: Namespace) -> None:
    """Publish years, sales, backlog and mailing list for each batch of workbooks."""
    store = Store(spark, args.output)
    uploads = _load_uploads(spark, args, KINDS)
    suppressed_emails = _read_suppressed_emails(spark, args)
    _report_rejected_batches(
        batches.process_batches(uploads, store, args.year, suppressed_emails)
    )


@command(
    "load",
    {"kind": {"choices": KINDS}},
    WORKBOOK_ARGS,
    SUPPRESSION_LIST_ARG,
    OUTPUT_ARG,
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the workbooks of one kind into a stored table, quarantining invalid files."""
    store = Store(spark, args.output)
    uploads = _load_uploads(spark, args, [args.kind])
    if args.kind == CONTACTS.kind:
        empty_df = spark.createDataFrame([], tables.SUPPRESSED_EMAILS.schema)
        suppressed_emails = (
            _read_suppressed_emails(spark, args) if args.suppressed else empty_df
        )
        workbook_loads.load_directory(uploads, parse_opt_outs(suppressed_emails), store)
    else:
        workbook_loads.load_lines(uploads, store, workbook_loads.LINE_TABLES[args.kind])


@command(
    "watch", {"folder": WORKBOOK_ARGS["--folder"]}, TRIGGER_INTERVAL_ARG, OUTPUT_ARG
)
def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest workbooks as they arrive in a folder."""
    require_inputs(spark, {"folder": args.folder})
    uploads = workbooks.stream_xlsx_files(spark, args.folder)
    intake.stream_workbooks(
        uploads, Store(spark, args.output), args.every
    ).awaitTermination()


@command("publish", RAW_TABLE_ARGS, SUPPRESSION_LIST_ARG, YEAR_ARG, OUTPUT_ARG)
def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish years, sales, backlog and mailing list from three Parquet tables."""
    input_paths = publish.InputPaths(
        args.contacts, args.sales, args.orders, args.suppressed
    )
    publish.publish_activity(input_paths, Store(spark, args.output), args.year)


@command("switch-year", YEAR_ARG, OUTPUT_ARG)
def _cmd_switch_year(spark: SparkSession, args: Namespace) -> None:
    """Publish results for another year from the records cleaned by 'publish' or 'batches'."""
    store = Store(spark, args.output)
    job = publish if store.snapshot().has(publish.CONTACTS) else batches
    job.switch_year(store, args.year)


@command(
    "export",
    {"--formats": {"nargs": "+", "choices": lists.EXPORTS}},
    YEAR_ARG,
    OUTPUT_ARG,
)
def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Export a mailing list from previously cleaned records."""
    store = Store(spark, args.output)
    formats = args.formats or list(lists.EXPORTS)
    records = _read_cleaned_records(store)
    _print_folders(lists.export_mailing_list(records, store, formats, args.year))


@command("yearly-lists", YEAR_ARG, OUTPUT_ARG)
def _cmd_yearly_lists(spark: SparkSession, args: Namespace) -> None:
    """Publish each year's mailing list, or refresh one year, from previously cleaned records."""
    store = Store(spark, args.output)
    records = _read_cleaned_records(store)
    if args.year is None:
        lists.publish_yearly_lists(records, store)
    else:
        lists.refresh_yearly_list(records, store, args.year)


@command("opt-out", {"suppressed": SUPPRESSION_LIST_ARG["--suppressed"]}, OUTPUT_ARG)
def _cmd_opt_out(spark: SparkSession, args: Namespace) -> None:
    """Remove addresses from the published list, log them, and suppress them in future lists."""
    lists.apply_opt_outs(
        parse_opt_outs(_read_suppressed_emails(spark, args)), Store(spark, args.output)
    )


@command(
    "merge",
    {
        "kind": {"choices": MERGE_JOBS},
        "rows": {"help": "Parquet table of the load's raw rows"},
        "--name": {
            "help": "a load of this name is merged only once; by default its location"
        },
    },
    OUTPUT_ARG,
)
def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of raw rows into the stored sales summary or address book."""
    require_inputs(spark, {args.kind: args.rows})
    raw_df = spark.read.parquet(args.rows)
    MERGE_JOBS[args.kind](raw_df, Store(spark, args.output), args.name or args.rows)


@command(
    "history",
    {"name": {"help": "a load of this name is applied only once"}},
    DATA,
    OUTPUT_ARG,
)
def _cmd_history(spark: SparkSession, args: Namespace) -> None:
    """Update the mailing list history from a folder of new raw rows."""
    records = Records.from_raw(
        *(table.read(spark, args.data) for table in tables.RECORD_TABLES)
    )
    list_history.update_history(records, Store(spark, args.output), args.name)


@command(
    "list-at",
    {"moment": {"type": datetime.fromisoformat, "help": "a time in UTC"}},
    OUTPUT_ARG,
)
def _cmd_list_at(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of the mailing list as of a given timestamp."""
    entries = list_history.list_at(Store(spark, args.output), args.moment)
    entries.orderBy(*list_history.ENTRY_KEY).show(MAX_DISPLAY_ROWS, truncate=60)


@command(
    "stream",
    {
        "job": {"choices": STREAMING_JOBS},
        "--batch-megabytes": {"type": int, "default": tables.BATCH_MEGABYTES},
    },
    DATA,
    TRIGGER_INTERVAL_ARG,
    OUTPUT_ARG,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output as files are added to the raw tables."""
    job, input_tables = STREAMING_JOBS[args.job]
    streams = [
        table.stream(spark, args.data, args.batch_megabytes) for table in input_tables
    ]
    source = streams[0] if len(streams) == 1 else Records.from_raw(*streams)
    job(source, Store(spark, args.output), args.every).awaitTermination()


@command(
    "query",
    {
        "name": {"choices": sorted(named_queries()), "metavar": "name"},
        "--set": {
            "type": _parse_parameter,
            "action": "append",
            "metavar": "PARAMETER=VALUE",
            "help": "such as year=2025, year=all or as_of=2026-07-01",
        },
        "--save": {"help": "write all rows to this new Parquet folder"},
    },
    DATA,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of raw tables."""
    result = named_queries()[args.name](spark, args.data, **dict(args.set or ()))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


@command("show", TABLE_ARG, OUTPUT_ARG)
def _cmd_show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a published table."""
    Store(spark, args.output).read(Table(args.table)).show(
        MAX_DISPLAY_ROWS, truncate=60
    )


@command("where", TABLE_ARG, OUTPUT_ARG)
def _cmd_where(spark: SparkSession, args: Namespace) -> None:
    """Print the current path of an export, a model or a table stored in a single folder."""
    print(Store(spark, args.output).snapshot().folder(Table(args.table)))


@command("compact", TABLE_ARG, OUTPUT_ARG)
def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an incrementally loaded table. Run only when no load is in progress."""
    with Store(spark, args.output).commit() as commit:
        commit.compact(Table(args.table))


@command("unused", OUTPUT_ARG)
def _cmd_unused(spark: SparkSession, args: Namespace) -> None:
    """List the output folders that no current table references."""
    for folder in Store(spark, args.output).unused_folders():
        print(folder)


def _load_uploads(
    spark: SparkSession, args: Namespace, kinds: Sequence[str]
) -> DataFrame:
    if args.uploads:
        require_inputs(spark, {"uploads": args.uploads})
        return spark.read.schema(tables.WORKBOOK_FILES.schema).parquet(args.uploads)
    if args.folder:
        require_inputs(spark, {"folder": args.folder})
        return workbooks.read_xlsx_files(spark, args.folder)
    paths = {kind: getattr(args, kind) for kind in sorted(kinds)}
    require_inputs(spark, paths)
    return union_by_name(
        *(workbooks.read_xlsx_files(spark, paths[kind], kind) for kind in kinds)
    )


def _read_cleaned_records(store: Store) -> Records:
    snapshot = store.snapshot()
    has_published_records = snapshot.has(publish.CONTACTS)
    return (
        publish.published_records if has_published_records else batches.stored_records
    )(snapshot)


def _read_suppressed_emails(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.suppressed is None:
        return None
    require_inputs(spark, {"suppressed": args.suppressed})
    return tables.read_suppression_list(spark, args.suppressed)


def _report_rejected_batches(validated: batches.ValidatedUploads) -> None:
    is_accepted = F.col("verdict") == ACCEPTED
    rejected = validated.verdicts.filter(~is_accepted)
    if not rejected.isEmpty():
        rejected.orderBy("batch_id").show(MAX_DISPLAY_ROWS, truncate=False)
        findings(validated.intake.verdicts).orderBy("path", "position").show(
            MAX_DISPLAY_ROWS, False
        )
    if validated.verdicts.filter(is_accepted).isEmpty():
        raise InputError("no batch was accepted")


def _print_folders(folders: dict[str, str]) -> None:
    for file_format, folder in folders.items():
        print(f"{file_format}: {folder}")
