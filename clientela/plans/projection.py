"""Projection helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows but block predicate pushdown. Column pruning still applies.

    Spark does not push filters below a projection that depends on the partition id.
    """
    return (
        df.withColumn("_fence", F.spark_partition_id() >= 0)
        .filter("_fence")
        .drop("_fence")
    )


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``df.withColumns(columns)`` for large expressions such as date or amount parsers.

    By default, Spark inlines them into every downstream filter and generates one Java method for
    them all, which exceeds the JVM's 8,000-byte JIT compilation limit and runs two to three times
    slower. The pushdown barrier prevents the inlining, and ``greatest(x, x)`` makes each a common
    subexpression with its own method. Apply filters that should reach the scan before this call.
    """
    return with_pushdown_barrier(
        df.withColumns({name: F.greatest(x, x) for name, x in columns.items()})
    )
