"""Per-customer sales and backlog summaries.

Every summary accepts extra grouping columns in ``by``, such as a year or a batch. Lines are
partially aggregated on the map side, so large customers do not skew any shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.cells import null_if_empty
from clientela.functions.measures import TOTAL_TYPE, first_non_empty_name, total
from clientela.operators.cleansing import label_items
from clientela.plans.ordering import number_rows, add_running_totals, top_n_per_group
from clientela.plans.projection import with_pushdown_barrier

# Item preview format: maximum number of labels, separator, and suffix added when truncated.
PREVIEW_LENGTH = 3
PREVIEW_SEPARATOR = " · "
PREVIEW_MORE = " …"


def get_customer_names(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's first non-empty name, its ``name_row_id``, and ``first_row_id``."""
    return get_names_from_occurrences(
        get_first_occurrences(df, *by, "customer_code", "customer_name"), by
    )


def get_first_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    """Return the minimum ``row_id`` per combination of ``columns``, using one hash aggregate.

    Predicate pushdown is blocked so that all downstream steps reuse one scan and one shuffle.
    """
    return with_pushdown_barrier(
        df.groupBy(*columns).agg(F.min("row_id").alias("row_id"))
    )


def get_names_from_occurrences(
    occurrences: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`get_customer_names` from the output of :func:`get_first_occurrences`.

    Aggregating a string column forces Spark to sort the occurrences.
    """
    return occurrences.groupBy(*by, "customer_code").agg(
        *name_aggregates(F.col("row_id"), "row_id")
    )


def name_aggregates(name_order: Column, row_order: str) -> list[Column]:
    """Build aggregates for the first non-empty name, its row id and the customer's first row id."""
    return [
        first_non_empty_name(name_order).alias("customer_name"),
        F.min(F.when(F.col("customer_name") != "", name_order)).alias("name_row_id"),
        F.min(row_order).alias("first_row_id"),
    ]


def summarize_sales(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's name, ``line_count``, net ``revenue`` and ``last_shipped_at``.

    Sales returns count towards ``line_count`` and ``last_shipped_at``. Grouping by name first lets
    the lines go through a hash aggregate; aggregating the name directly would sort them all.
    """
    per_name = sales.groupBy(*by, "customer_code", "customer_name").agg(
        F.min("row_id").alias("name_row_id"),
        F.min("row_id").alias("first_row_id"),
        F.count("*").alias("line_count"),
        F.sum("net_amount").alias("revenue"),
        F.max("shipped_at").alias("last_shipped_at"),
    )
    return combine_sales_summaries(per_name, by)


def combine_sales_summaries(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial sales summaries computed over disjoint sets of lines."""
    return partials.groupBy(*by, "customer_code").agg(
        *name_aggregates(F.col("name_row_id"), "first_row_id"),
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.max("last_shipped_at").alias("last_shipped_at"),
    )


def compute_backlog_measures(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's name, ``open_orders`` and ``backlog``.

    Orders are identified by order number only, so a number reused in a later year counts once.
    A line without an order number adds to the backlog but not to the count.
    """
    return combine_backlog_partials(compute_backlog_partials(orders, by), by)


def compute_backlog_partials(
    orders: DataFrame, by: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Aggregate each customer's lines separately by name, order number and each of ``extra_cols``.

    Each row holds one dimension's value, its minimum ``row_id`` and its total ``open_amount``. All
    grouping sets run in one hash aggregate, so the lines are scanned once and never sorted.
    """
    keys = [*by, "customer_code"]
    dimensions = ["customer_name", "order_no", *extra_cols]
    grouped = orders.groupingSets(
        [[*keys, dim] for dim in dimensions], *keys, *dimensions
    )
    return grouped.agg(
        F.min("row_id").alias("row_id"), F.sum("open_amount").alias("open_amount")
    )


def combine_backlog_partials(
    partials: DataFrame,
    by: Sequence[str],
    count_fn: Callable[[Column], Column] = F.count,
) -> DataFrame:
    """Merge the output of :func:`compute_backlog_partials` into backlog measures.

    ``count_fn`` must be a distinct count if an order number can repeat within a group.
    """
    return partials.groupBy(*by, "customer_code").agg(
        *name_aggregates(F.col("row_id"), "row_id"),
        count_fn(null_if_empty("order_no")).alias("open_orders"),
        total("open_amount", F.col("order_no").isNotNull())
        .cast(TOTAL_TYPE)
        .alias("backlog"),
    )


def summarize_backlog(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`compute_backlog_measures` plus an ``item_preview`` (``''`` if no labels)."""
    keys = [*by, "customer_code"]
    has_label = F.col("label").isNotNull()
    partials = compute_backlog_partials(label_items(orders), by, "label").filter(
        ~F.col("label").eqNullSafe("")
    )
    combined = combine_backlog_partials(partials, [*by, "label"])
    top_rows = top_n_per_group(
        combined, keys, [has_label, "first_row_id"], PREVIEW_LENGTH + 2
    )
    labels = F.sort_array(
        F.collect_list(F.when(has_label, F.struct("first_row_id", "label")))
    )
    return top_rows.groupBy(*keys).agg(
        *(
            F.min_by(name, "rank").alias(name)
            for name in combined.drop(*keys, "label").columns
        ),
        format_preview(labels).alias("item_preview"),
    )


def get_distinct_labels(
    labelled_orders: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's distinct non-empty labels with their first ``row_id``."""
    return (
        labelled_orders.filter(F.col("label") != "")
        .groupBy(*by, "customer_code", "label")
        .agg(F.min("row_id").alias("row_id"))
    )


def get_backlog_items(orders: DataFrame) -> DataFrame:
    """Return each customer's distinct item labels, with a ``position`` by first occurrence."""
    labels = get_distinct_labels(label_items(orders))
    numbered = add_running_totals(
        labels, ["customer_code"], ["row_id"], position=F.lit(1)
    )
    return numbered.drop("row_id")


def leading_labels(labelled_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each customer's first labels into ``leading_labels``, an array of (row_id, label).

    Keeps one more label than the preview shows so that truncation can be detected.
    """
    keys = [*by, "customer_code"]
    top_labels = top_n_per_group(
        get_distinct_labels(labelled_orders, by), keys, ["row_id"], PREVIEW_LENGTH + 1
    )
    sorted_labels = F.sort_array(F.collect_list(F.struct("row_id", "label")))
    return top_labels.groupBy(*keys).agg(sorted_labels.alias("leading_labels"))


def format_preview(labels: Column) -> Column:
    """Format an array from :func:`leading_labels` as a preview string."""
    preview = F.concat_ws(
        PREVIEW_SEPARATOR, F.slice(labels["label"], 1, PREVIEW_LENGTH)
    )
    return F.concat(
        preview, F.when(F.size(labels) > PREVIEW_LENGTH, PREVIEW_MORE).otherwise("")
    )


def build_item_previews(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build an ``item_preview`` of the first items for each customer with a labelled open line."""
    preview = format_preview(F.col("leading_labels")).alias("item_preview")
    return leading_labels(label_items(orders), by).select(*by, "customer_code", preview)


def summary_sort_order(measure: str) -> list[Column]:
    """Return a summary's sort keys: ``measure`` descending, ties broken by first occurrence."""
    return [F.col(measure).desc(), F.col("first_row_id")]


def ranked(summary: DataFrame, measure: str) -> DataFrame:
    """Sort a summary by :func:`summary_sort_order` and add each row's ``position``."""
    return number_rows(summary, summary_sort_order(measure))


def compute_grand_total(summary: DataFrame, measure: str) -> DataFrame:
    """Return one row with the number of ``customers`` in a summary and the sum of ``measure``."""
    return summary.agg(F.count("*").alias("customers"), total(measure).alias(measure))
