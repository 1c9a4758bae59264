"""Incrementally maintain the sales summary, backlog summary and daily revenue tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientela.functions.measures import TOTAL_TYPE, total
from clientela.operators import summaries
from clientela.operators.cleansing import clean_open_orders, clean_sales, label_items
from clientela.operators.trends import daily_revenue
from clientela.plans.joins import union_by_name
from clientela.plans.staging import stage
from clientela.sources.store import Commit, Store, Table
from clientela.streaming import sink

ORDER_KEY_COLUMNS = ["customer_code", "order_no"]
LIVE_SALES = Table("live_sales", key=("customer_code",))
LIVE_BACKLOG = Table("live_backlog", key=("customer_code",))
DAILY_REVENUE = Table("daily_revenue", key=("ship_day",))


def stream_sales(
    shipment_rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert changed customer sales summaries into ``LIVE_SALES``."""
    line_summaries = clean_sales(shipment_rows).withColumns(
        {
            "name_row_id": F.col("row_id"),
            "first_row_id": F.col("row_id"),
            "line_count": F.lit(1),
            "revenue": F.col("net_amount"),
            "last_shipped_at": F.col("shipped_at"),
        }
    )
    return _start_upsert_stream(
        summaries.combine_sales_summaries(line_summaries), store, LIVE_SALES, every
    )


def stream_daily_revenue(
    shipment_rows: DataFrame,
    store: Store,
    every: str | None = None,
    late_after_days: int = 14,
) -> StreamingQuery:
    """Upsert each day with new lines into ``DAILY_REVENUE``, however late the lines arrive."""
    daily_totals = daily_revenue(clean_sales(shipment_rows), late_after_days)
    return _start_upsert_stream(daily_totals, store, DAILY_REVENUE, every)


def _start_upsert_stream(
    changes: DataFrame, store: Store, table: Table, every: str | None
) -> StreamingQuery:
    def upsert_batch(commit: Commit, batch: DataFrame) -> None:
        commit.upsert(table, batch.hint("rebalance"))

    return sink.start(changes, store, table.name, upsert_batch, every)


def stream_backlog(
    order_rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert changed customer backlog summaries into ``LIVE_BACKLOG``.

    The streaming state is a running line count per order. An order is new if all its lines are in
    the current micro-batch, so the exact distinct order count is a simple sum. Unlike streaming
    deduplication, counting pre-aggregates very large orders before the shuffle.
    """
    lines = label_items(clean_open_orders(order_rows))
    lines_with_order_no = lines.filter(F.col("order_no") != "")
    events = union_by_name(
        lines.select(
            *ORDER_KEY_COLUMNS, "customer_name", "row_id", "open_amount", "label"
        ),
        lines_with_order_no.groupBy(*ORDER_KEY_COLUMNS).agg(
            F.count("*").alias("lines_so_far")
        ),
    )
    return sink.start(events, store, LIVE_BACKLOG.name, _merge_backlog, every)


def _merge_backlog(commit: Commit, events: DataFrame) -> None:
    events = stage(events)
    is_new = F.max("lines_so_far") == F.count("row_id")
    orders = events.groupBy(*ORDER_KEY_COLUMNS).agg(
        is_new.cast("bigint").alias("open_orders")
    )
    lines = events.filter(F.col("row_id").isNotNull()).select(
        "customer_code",
        "customer_name",
        F.col("row_id").alias("name_row_id"),
        F.col("row_id").alias("first_row_id"),
        F.col("open_amount").alias("backlog"),
        F.array(F.struct("row_id", "label")).alias("leading_labels"),
    )
    commit.merge(
        LIVE_BACKLOG,
        stage(_combine_backlogs(union_by_name(lines, orders))),
        _combine_backlogs,
    )


def _combine_backlogs(parts: DataFrame) -> DataFrame:
    """Merge partial backlog summaries by customer.

    Item previews are mergeable because the overall leading labels are a subset of the partial ones.
    """
    measures = parts.groupBy("customer_code").agg(
        *summaries.name_aggregates(F.col("name_row_id"), "first_row_id"),
        total("open_orders").alias("open_orders"),
        total("backlog").cast(TOTAL_TYPE).alias("backlog"),
    )
    labels = summaries.leading_labels(
        parts.select("customer_code", F.inline("leading_labels"))
    )
    return measures.join(labels, "customer_code", "left").withColumn(
        "item_preview", summaries.format_preview(F.col("leading_labels"))
    )
