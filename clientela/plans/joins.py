"""Skew-resistant joins and unions that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.plans.projection import with_pushdown_barrier
from clientela.plans.staging import repartition_for_fanout

# Approximate number of rows on each side of a tile (a pair of blocks).
TILE_SIDE = 512
# Maximum row count for broadcasting a key list, checked against an actual count.
BROADCAST_KEYS = 500_000


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of outer joins with a single shuffle, and
    partial aggregation reduces hot keys before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if it considers it small enough. Otherwise adaptive query execution
    (AQE) splits the hot keys of ``rows`` across tasks, but only if both sides are shuffled for the
    join itself, and a table already grouped by ``keys`` would not be. Null-safe equality hashes
    different expressions from the grouping, which forces that shuffle.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. An inner join runs as a filtered
    left join so that a bad size estimate can never cause ``rows`` to be broadcast.
    """
    if how == "inner":
        joined = lookup_join(
            rows, table.withColumn("_found", F.lit(True)), keys, "left"
        )
        return with_pushdown_barrier(joined).filter("_found").drop("_found")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def generate_tiled_pairs(
    rows: DataFrame, bucket_cols: Sequence[str], member: Column, size: Column
) -> DataFrame:
    """Return all unordered pairs of members within each bucket, as ``a`` and ``b`` with a < b.

    Intended as the last step of a search that has already pruned and split its buckets as far as
    possible without losing pairs. Buckets whose ``size`` is still large are hashed into blocks, and
    each pair of blocks gets its own join key, which bounds the work per key.
    """
    n_blocks = F.ceil(size / TILE_SIDE)
    members = rows.select(
        *bucket_cols, member.alias("member"), n_blocks.alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("member"), F.col("blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select(
        *bucket_cols,
        F.col("member").alias("a"),
        block_id.alias("i"),
        all_blocks.alias("j"),
    )
    right = members.select(
        *bucket_cols,
        F.col("member").alias("b"),
        all_blocks.alias("i"),
        block_id.alias("j"),
    )
    join_keys = [*bucket_cols, "i", "j"]
    pairs = repartition_for_fanout(left, *join_keys).join(
        right.hint("merge"), join_keys
    )
    return pairs.filter(F.col("a") < F.col("b")).select(*bucket_cols, "a", "b")
