"""Row numbers, running totals and exact medians without a window over a whole table or group.

Rows are range-partitioned into similarly sized partitions regardless of group skew. Each partition
is processed independently, then adjusted by an offset from the preceding partitions. Range
boundaries are sampled, so the partitions are checkpointed to keep them identical for every consumer
and task retry.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.plans.joins import lookup_join
from clientela.plans.staging import stage

# monotonically_increasing_id() stores the row index in this many low bits, the partition id above.
ROW_BITS = 33


def number_rows(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort ``rows`` by ``order_by``, which must have no ties, and prepend 1-based ``position``."""
    sorted_df = stage(
        rows.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", ROW_BITS).cast("int")
    # Only one count per partition is collected to the driver.
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in partition_ids), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    position = partition_offset + F.col("_id") % (1 << ROW_BITS)
    return sorted_df.select(position.alias("position"), *rows.columns)


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every map task, so skewed groups are reduced before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def add_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a per-group running total for each keyword argument, including the current row."""
    return _add_running_aggregates(
        rows,
        by,
        order_by,
        values,
        F.sum,
        lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def add_running_maxima(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a per-group running maximum for each keyword argument, ignoring nulls."""
    return _add_running_aggregates(rows, by, order_by, values, F.max, F.greatest)


def compute_lower_medians(
    rows: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``size`` and lower ``median``, the value at rank ceil(size / 2)."""
    counts = stage(rows.groupBy(*by, value_col).count())
    sizes = counts.groupBy(*by).agg(F.sum("count").alias("size"))
    cumulative = lookup_join(
        add_running_totals(counts, by, [value_col], reached=F.col("count")), sizes, by
    )
    upper_half = cumulative.filter(F.col("reached") * 2 >= F.col("size"))
    return upper_half.groupBy(*by, "size").agg(F.min(value_col).alias("median"))


def _add_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = rows.withColumns(dict(values)).repartitionByRange(*by, *order_by)
    group_key = F.struct(*by) if by else F.lit(0)
    staged = stage(
        partitioned.withColumns({"_group": group_key, "_slice": F.spark_partition_id()})
    )
    keys = ["_group", "_slice"]

    # Only a partition's first group can continue from an earlier partition, so there is at most one
    # offset row per partition, regardless of row and group counts. This bounds the broadcast size.
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy(*keys)
        .agg(*(agg_fn(name).alias(name) for name in values))
        .withColumns(
            {f"_carry_{name}": agg_fn(name).over(preceding_window) for name in values}
        )
        .withColumn("_continues", F.row_number().over(group_window) > 1)
        .filter("_continues")
        .drop("_continues", *values)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = (
        combine_fn(agg_fn(name).over(running_window), F.col(f"_carry_{name}")).alias(
            name
        )
        for name in values
    )
    passthrough_cols = rows.drop(*values).columns
    return staged.join(F.broadcast(offsets), keys, "left").select(
        *passthrough_cols, *running_cols
    )
