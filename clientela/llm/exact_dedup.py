"""Sort-based exact deduplication, using only built-in functions.

Normalised texts are range-partitioned on sampled boundaries, with the partition id in the ``slice``
column. Spark sorts each partition, spilling as needed, and a row starts a new run unless it is
byte-for-byte equal to the previous row. Equality is never decided by a hash.

A boundary may fall among identical texts, so a large duplicate group is spread across partitions
to avoid skew. Its runs lie at the partition boundaries and are merged afterwards, again by
comparing their full bytes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm.corpus import ROW_KEY, only, materialise, texts, exclude_docs
from clientela.plans.staging import get_task_count

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
PREFIX_BYTES = 32
SAMPLES_PER_PARTITION = 40


def find_exact_duplicates(
    docs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each row gets its group's ``keep_id`` and ``group_size``, the ``text_sha256`` of the normalised
    text, and ``kept``, which is true for exactly one row per group: the one with the longest
    original text, then the smallest ``doc_id``. Null, empty and blank texts form one group.
    Identical rows are all counted, but at most one is kept. ``num_partitions`` controls
    parallelism and does not affect the result.
    """
    num_partitions = num_partitions or get_task_count(docs.sparkSession)
    df = texts(docs)
    runs = materialise(
        _runs(
            _normalise_texts(df),
            _sample_range_bounds(df, num_partitions),
            num_partitions,
        )
    )

    # At most two runs per partition touch a boundary, which limits the window and broadcast sizes.
    text_window = Window.partitionBy("edge").orderBy(*_dedup_order(), "slice")
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = runs.filter(F.col("edge").isNotNull()).select(
        "slice",
        "run",
        F.first("doc_id").over(unbounded_window).alias("overall_id"),
        F.sum("run_size").over(unbounded_window).alias("overall_size"),
        (F.row_number().over(text_window) == 1).alias("leads"),
    )
    is_interior_run = F.col("leads").isNull()
    return runs.join(F.broadcast(merged_runs), ["slice", "run"], "left").select(
        *ROW_KEY,
        F.when(is_interior_run, F.col("run_id"))
        .otherwise(F.col("overall_id"))
        .alias("keep_id"),
        F.coalesce("overall_size", "run_size").alias("group_size"),
        (F.col("opens") & (is_interior_run | F.col("leads"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the row :func:`find_exact_duplicates` selects in each group."""
    duplicates = find_exact_duplicates(docs).filter(F.col("group_size") > 1)
    keys_to_drop = materialise(
        duplicates.groupBy(*ROW_KEY)
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    remaining = exclude_docs(docs, keys_to_drop)
    keys_to_restore = keys_to_drop.filter("one_stays")
    if keys_to_restore.isEmpty():
        return remaining
    return remaining.union(
        only(docs, keys_to_restore).dropDuplicates(["doc_id", "text"])
    )


def _dedup_order() -> list[Column]:
    return [F.desc("length"), F.asc_nulls_last("doc_id"), F.asc("text_key")]


def _normalise_texts(df: DataFrame) -> DataFrame:
    """Add the normalised bytes to compare and a bounded-length ``range_key`` to partition by.

    The key consists of the leading bytes, a digest to separate texts with the same prefix, and a
    row key hash that salts identical texts. ``text_range`` is the key without the salt.
    """
    content = F.regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary")
    prefix = F.rpad(
        F.hex(F.substring("content", 1, PREFIX_BYTES)), 2 * PREFIX_BYTES, "0"
    )
    return (
        df.select(*ROW_KEY, F.length("text").alias("length"), content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("text_range", F.concat(prefix, "text_sha256"))
        .withColumn("range_key", F.concat("text_range", F.hex(F.xxhash64(*ROW_KEY))))
    )


def _sample_range_bounds(df: DataFrame, num_partitions: int) -> list[str]:
    """Return evenly spaced boundary keys from a sample sized only by the partition count."""
    fraction = min(1.0, num_partitions * SAMPLES_PER_PARTITION / max(df.count(), 1))
    sample = _normalise_texts(df.sample(fraction, seed=0)).select("range_key").collect()
    keys = sorted(row.range_key for row in sample)
    return (
        sorted(
            {keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)}
        )
        if keys
        else []
    )


def _runs(df: DataFrame, range_bounds: list[str], num_partitions: int) -> DataFrame:
    """Number the runs of equal texts per partition. Only boundary runs keep bytes, in ``edge``."""
    bounds = F.array_remove(F.split(F.lit(",".join(range_bounds)), ","), "")

    def bisect_step(index: Column, step: Column) -> Column:
        reaches_bound = F.get(bounds, index + step - 1) <= F.col("range_key")
        return F.when(reaches_bound, index + step).otherwise(index)

    steps = F.lit([1 << bit for bit in range(len(range_bounds).bit_length(), -1, -1)])
    with_partition_id = df.withColumn(
        "slice", F.aggregate(steps, F.lit(0), bisect_step)
    )
    lower, upper = (F.get(bounds, F.col("slice") + offset) for offset in (-1, 0))
    at_boundary = lower.startswith(F.col("text_range")) | upper.startswith(
        F.col("text_range")
    )

    sort_window = Window.partitionBy("slice").orderBy("content", *_dedup_order())
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(sort_window))
    cumulative_window = (
        Window.partitionBy("slice")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("slice", "run")
    return (
        with_partition_id.withColumn("at_edge", at_boundary)
        .repartitionById(num_partitions, "slice")
        .withColumns({"opens": is_run_start, "place": F.row_number().over(sort_window)})
        .withColumn("edge", F.when(F.col("opens") & F.col("at_edge"), F.col("content")))
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .withColumn("run_id", F.min_by("doc_id", "place").over(run_window))
        .withColumn("run_size", F.count("*").over(run_window))
        .drop("content", "text_range", "range_key", "at_edge", "place")
    )
