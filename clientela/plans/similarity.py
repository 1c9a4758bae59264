"""Exact set similarity join using prefix filtering.

When each set's tokens are sorted by ascending frequency, the first token shared by two similar sets
must lie in a short prefix of both (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
Sets are therefore bucketed by prefix token and compared only within a bucket. The same holds for
the second shared token with a prefix one token longer, and so on, so a hot bucket can be split by
the next token without losing any pairs.

Each split multiplies the row count, so only buckets too large for one task are split before the
shuffle. Each row carries its set's tokens, so candidate pairs are verified locally, never shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.plans.joins import BROADCAST_KEYS, lookup_join, union_by_name
from clientela.plans.ordering import number_rows
from clientela.plans.staging import repartition_for_fanout, stage_as_table
from clientela.plans.tile_search import EPSILON, similar_in_tiles

# Buckets with more sets than the threshold are tiled, or split on up to MAX_DEPTH tokens in total.
HOT_BUCKET_THRESHOLD = 100_000
MAX_DEPTH = 4
# When sizing a bucket, each set is weighted by its token count divided by this, rounded up.
TYPICAL_LENGTH = 32
# Appended to every set so that two sets still share a next token after their last real one.
END_SENTINEL = 2**31 - 1


def jaccard(a: Column | str, b: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements; null if both are empty."""
    intersection_size = F.size(F.array_intersect(a, b))
    return F.try_divide(intersection_size, F.size(a) + F.size(b) - intersection_size)


def find_similar_sets(
    sets: DataFrame, threshold: float, max_bucket_size: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return all id pairs ``a`` < ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` must have a unique ``id`` and a non-empty array of distinct ``tokens``, and is read
    several times. ``max_bucket_size`` only affects performance, not the result.
    """
    tiles = _assign_tiles(
        _assign_buckets(stage_as_table(_rank_tokens(sets, threshold)), max_bucket_size)
    )
    id_type = sets.schema["id"].dataType.simpleString()
    pairs = (
        repartition_for_fanout(tiles, "tile")
        .sortWithinPartitions("tile", F.size("tokens"))
        .mapInArrow(
            partial(similar_in_tiles, threshold=threshold),
            f"a {id_type}, b {id_type}, similarity double",
        )
    )
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"
    )


def _rank_tokens(sets: DataFrame, threshold: float) -> DataFrame:
    """Encode each set's ``tokens`` as frequency ranks, rarest first, and add its ``slack``.

    ``slack`` is the maximum number of the set's tokens that a matching set can be missing.
    """
    token = F.explode("tokens").alias("token")
    counts = sets.select(token).groupBy("token").count()
    ranks = number_rows(counts, ["count", "token"]).drop("count")
    tokens = repartition_for_fanout(sets.select("id", "tokens"), "id").select(
        "id", token
    )
    set_size = F.count("*")
    slack = set_size - F.greatest(F.ceil(set_size * threshold - EPSILON), F.lit(1))
    sorted_ranks = F.sort_array(F.collect_list(F.col("position").cast("int")))
    return (
        lookup_join(tokens, _broadcast_if_small(ranks), ["token"], "left")
        .groupBy("id")
        .agg(
            F.array_append(sorted_ranks, END_SENTINEL).alias("tokens"),
            slack.cast("int").alias("slack"),
        )
    )


def _assign_buckets(ranked_sets: DataFrame, max_bucket_size: int) -> DataFrame:
    """Assign each set to its candidate buckets; those still oversized get a ``blocks`` count.

    The bucket key is a hash of the set's first ``place`` tokens, omitting ``skipped`` of them.
    """
    prefix_len = F.col("place")
    skipped = F.col("skipped")
    skip = F.col("skip")
    next_tokens = F.slice("tokens", prefix_len + 1, F.col("slack") - skipped + 1)
    weight = F.ceil(F.size("tokens") / TYPICAL_LENGTH)
    n_blocks = F.ceil(F.sum(weight) / max_bucket_size)
    # Tiling replicates a set per block; splitting does so per next token, and long sets have many.
    should_split = (
        F.sum(weight * (F.col("slack") - skipped + 1)) <= F.sum(weight) * n_blocks
    )
    measures = n_blocks.alias("blocks"), should_split.alias("split_pays")
    pending = ranked_sets.withColumns(
        dict.fromkeys(("bucket", "place", "skipped"), F.lit(0))
    )
    assigned_dfs = []
    for depth in range(1, MAX_DEPTH + 1):
        entries = (
            pending.select("*", F.posexplode(next_tokens).alias("skip", "token"))
            .withColumn("bucket", F.xxhash64("bucket", "token"))
            .withColumns({"place": prefix_len + skip + 1, "skipped": skipped + skip})
            .drop("blocks", "split_pays", "skip", "token")
        )
        hot_buckets = stage_as_table(
            entries.groupBy("bucket").agg(*measures).filter("blocks > 1")
        )
        members = lookup_join(
            entries, _broadcast_if_small(hot_buckets), ["bucket"], "left"
        )
        if depth == MAX_DEPTH or hot_buckets.filter("split_pays").isEmpty():
            assigned_dfs.append(members)
            break
        is_split = F.coalesce("split_pays", F.lit(False)) & (
            prefix_len < F.size("tokens")
        )
        assigned_dfs.append(members.filter(~is_split))
        pending = members.filter(is_split)
    return union_by_name(*assigned_dfs).drop("split_pays")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign one ``tile`` per bucket, or one per pair of blocks for an oversized bucket.

    Two sets are compared in the tile where their ``side`` values sum to 0.
    """
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("id"), n_blocks)
    other_block_id = F.col("other")
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        F.xxhash64(
            "bucket",
            F.least(block_id, other_block_id),
            F.greatest(block_id, other_block_id),
        ).alias("tile"),
        F.signum(block_id - other_block_id).cast("tinyint").alias("side"),
        *members.drop("bucket", "blocks").columns,
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_KEYS else df
