"""Queries that build stored results by replaying full tables as incremental loads or streams."""

from collections.abc import Callable, Iterator
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientela.jobs import incremental, list_history, lists, publish, workbook_loads
from clientela.operators.cleansing import Records
from clientela.plans.joins import union_by_name
from clientela.plans.staging import map_concurrently, stage_as_table
from clientela.queries.common import (
    CUTOFF,
    load_records,
    open_store,
    select_output_columns,
)
from clientela.sources.store import Store
from clientela.sources.tables import (
    CONTACT_ROWS,
    ORDER_ROWS,
    RECORD_TABLES,
    SHIPMENT_ROWS,
    WORKBOOK_FILES,
)
from clientela.streaming import intake, mailing, summaries


def merge_sales_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each yearly load into the stored sales summary per customer and year, and return it."""
    store = open_store(spark, output)
    for load_name, load_df in _iter_yearly_loads(SHIPMENT_ROWS.read(spark, data_dir)):
        incremental.merge_sales_load(load_df, store, load_name)
    summary_df = store.read(incremental.YEARLY_SALES)
    return select_output_columns(
        summary_df, "booked_year", *publish.RESULT_COLUMNS["sales"], "first_row_id"
    )


def upsert_contact_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each yearly load into the stored contact directory, and return it."""
    store = open_store(spark, output)
    for load_name, load_df in _iter_yearly_loads(CONTACT_ROWS.read(spark, data_dir)):
        incremental.merge_contact_load(load_df, store, load_name)
    return incremental.read_address_book(store)


def mailing_list_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored mailing list history with each yearly load, and return it."""
    store = open_store(spark, output)
    cleaned_dfs = map(list_history.essentials, load_records(spark, data_dir))
    for load_name, *load_dfs in _iter_yearly_loads(
        *map_concurrently(spark, stage_as_table, cleaned_dfs)
    ):
        list_history.update_history(Records(*load_dfs), store, load_name)
    return store.read(list_history.HISTORY)


def _iter_yearly_loads(*dfs: DataFrame) -> Iterator[tuple]:
    """Yield a load name and each DataFrame's rows per arrival year, oldest first.

    Uses range predicates so that the filters can be pushed down to the scan.
    """
    arrival_cols = [
        F.col("added_at" if "added_at" in df.columns else "received_at") for df in dfs
    ]
    years_df = union_by_name(
        *(df.select(F.year(ts).alias("year")) for df, ts in zip(dfs, arrival_cols))
    )
    years = sorted(year for (year,) in years_df.distinct().collect())
    if not years:
        yield "nothing", *dfs
    for year in years:
        predicates = (
            (ts >= _year_start(year)) & (ts < _year_start(year + 1))
            for ts in arrival_cols
        )
        yield f"received-{year}", *(
            df.filter(predicate) for df, predicate in zip(dfs, predicates)
        )


def _year_start(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))


def replace_reuploaded_workbooks(
    spark: SparkSession, data_dir: str, loads: int = 3, output: str | None = None
) -> DataFrame:
    """Load the sales uploads in several batches, and summarize the stored sales per path."""
    store = open_store(spark, output)
    files_df = WORKBOOK_FILES.read(spark, data_dir)
    file_id = F.col("file_id")
    min_id, max_id = files_df.agg(
        F.zeroifnull(F.min(file_id)), F.zeroifnull(F.max(file_id))
    ).first()
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * i // loads for i in range(loads + 1)}
    )
    for start, end in pairwise(bounds):
        load_df = files_df.filter(file_id.between(start, end - 1))
        workbook_loads.load_lines(load_df, store, workbook_loads.SALES_TABLES)
    return select_output_columns(workbook_loads.summarise_sales_by_path(store))


def apply_opt_outs(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, output: str | None = None
) -> DataFrame:
    """Publish the mailing list using opt-outs before the cutoff, then apply the remaining ones.

    Return both the kept and the removed entries.
    """
    store = open_store(spark, output)
    records = load_records(spark, data_dir)
    is_before_cutoff = F.col("added_at") < cutoff
    lists.publish_list(
        records._replace(opt_outs=records.opt_outs.filter(is_before_cutoff)), store
    )
    lists.apply_opt_outs(records.opt_outs.filter(~is_before_cutoff), store)
    snapshot = store.snapshot()
    return union_by_name(
        snapshot.read(publish.MAILING_LIST).withColumn("status", F.lit("kept")),
        snapshot.read(lists.REMOVALS).withColumn("status", F.lit("removed")),
    ).select("email", "customer_code", "status", "removed_at")


def stream_sales_by_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the shipment rows into a stored sales summary, and return it once caught up."""
    store = open_store(spark, output)
    _run_stream_to_completion(
        summaries.stream_sales, SHIPMENT_ROWS.stream(spark, data_dir), store
    )
    return select_output_columns(
        store.read(summaries.LIVE_SALES), *publish.RESULT_COLUMNS["sales"]
    )


def stream_backlog_by_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the order rows into a stored backlog summary, and return it once caught up."""
    store = open_store(spark, output)
    _run_stream_to_completion(
        summaries.stream_backlog, ORDER_ROWS.stream(spark, data_dir), store
    )
    return select_output_columns(
        store.read(summaries.LIVE_BACKLOG), *publish.RESULT_COLUMNS["backlog"]
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the shipment rows into a daily revenue table, and return it once caught up."""
    store = open_store(spark, output)
    _run_stream_to_completion(
        summaries.stream_daily_revenue, SHIPMENT_ROWS.stream(spark, data_dir), store
    )
    return select_output_columns(store.read(summaries.DAILY_REVENUE))


def stream_mailing_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all four inputs into a stored mailing list, and return it once caught up."""
    store = open_store(spark, output)
    streams = Records.from_raw(
        *(table.stream(spark, data_dir) for table in RECORD_TABLES)
    )
    _run_stream_to_completion(mailing.stream_mailing_list, streams, store)
    return store.read(mailing.LIVE_LIST)


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream uploads into one table per workbook type, and report on each upload once caught up."""
    store = open_store(spark, output)
    _run_stream_to_completion(
        intake.stream_workbooks, WORKBOOK_FILES.stream(spark, data_dir), store
    )
    return select_output_columns(intake.build_intake_report(store))


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    streams: DataFrame | Records,
    store: Store,
) -> None:
    query = start_query(streams, store)
    try:
        query.awaitTermination()
    finally:
        query.stop()
