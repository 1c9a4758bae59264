"""Approximate aggregations using fixed-size sketches, for when exact ones need a costly shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.operators.purchases import (
    filter_dated_sales,
    purchases,
    filter_lines_with_item,
)
from clientela.operators.years import year_label

# 2^14 registers: up to about 16 KB per sketch, with a standard error below 1%.
HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Partial sketches are first merged into this many groups so that no single task reads them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS


def monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute an exact ``purchases`` count and a HyperLogLog ``sketch`` of buyers per ``month``."""
    return (
        filter_dated_sales(purchases(sales))
        .withColumn("group", _merge_group())
        .groupBy(F.trunc("day", "month").alias("month"), "group")
        .agg(
            F.count("*").alias("purchases"),
            F.hll_sketch_agg("customer_code", HLL_PRECISION).alias("sketch"),
        )
        .groupBy("month")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_active_buyers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct buyers per month and trailing ``months`` window, using only sketches."""
    offset = F.col("ahead")
    exploded = sketches.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    )
    return (
        exploded.groupBy(F.add_months("month", offset).alias("month"))
        .agg(
            F.sum(F.when(offset == 0, F.col("purchases"))).alias("purchases"),
            F.sum(F.when(offset == 0, F.hll_sketch_estimate("sketch"))).alias("buyers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"buyers_{months}_months"
            ),
        )
        .filter(F.col("purchases").isNotNull())
    )


def estimate_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of line amounts per year, separately for purchases and returns."""
    amount = F.col("amount").cast("double")
    keys = ["booked_year", "is_return"]
    merged = (
        sales.withColumns(
            {"booked_year": year_label(F.col("year")), "group": _merge_group()}
        )
        .groupBy(*keys, "group")
        .agg(F.kll_sketch_agg_double(amount, QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*keys)
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in QUANTILES.items()
    )
    return merged.select(
        *keys, F.kll_sketch_get_n_double("sketch").alias("line_count"), *estimates
    )


def estimate_frequent_purchases(
    sales: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find customer-item pairs that make up at least ``min_share`` of all purchases, in one pass.

    The frequent-items sketch overestimates by less than a fifth of ``min_share``. There are no
    false negatives, but pairs just below the threshold may be included.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    pair_key = F.concat_ws(
        ":", F.length("customer_code"), F.concat("customer_code", "item_code")
    )
    merged = (
        filter_lines_with_item(purchases(sales))
        .select(pair_key.alias("pair"), _merge_group().alias("group"))
        .groupBy("group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(pair, {max_tracked})").alias("sketch"),
        )
        .groupBy(F.lit("all").alias("group"))
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    top_pairs = merged.select(
        "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))
    )
    parts = F.split("item", ":", 2)
    code_length = parts[0].cast("int")
    codes = parts[1]
    return top_pairs.filter(
        F.col("count") >= F.col("total") * min_share * (1 - 1e-9)
    ).select(
        F.left(codes, code_length).alias("customer_code"),
        F.substr(codes, code_length + 1).alias("item_code"),
        F.col("count").alias("purchases"),
        "total",
    )
