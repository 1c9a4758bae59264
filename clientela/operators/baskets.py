"""Market basket analysis: exact co-occurrence counts for item pairs, at any basket size.

A basket is the set of distinct items that one customer bought on one day. Three optimisations keep
the work from growing quadratically with the largest basket, without affecting the result:

1. Items below the minimum support cannot be in a frequent pair and are pruned.
2. A pair with support ``s`` shares a basket that is not among the ``s - 1`` largest of either
   item. Each item therefore defers up to that many of its large baskets. These generate no
   candidate pairs for the item and are only probed for candidates generated by other baskets.
3. The remaining baskets are split into blocks of item IDs. Each task partially aggregates the pairs
   from two blocks, so its share of a basket is bounded and only counts are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.purchases import (
    filter_dated_sales,
    purchases,
    filter_lines_with_item,
)
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.ordering import number_rows, top_n_per_group
from clientela.plans.staging import repartition_for_fanout, stage

BASKET_KEY = ["customer_code", "day"]
BASKET_ITEM_KEY = [*BASKET_KEY, "item"]
BLOCK_SIZE = 1024
LARGE_BASKET_THRESHOLD = 4096


def items_bought_together(
    sales: DataFrame,
    min_support: int = 3,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_support`` baskets, with their ``lift``.

    ``large_basket_threshold`` only affects the execution strategy, not the result.
    """
    lines = stage(
        filter_lines_with_item(filter_dated_sales(purchases(sales)))
        .select(*BASKET_KEY, "item_code")
        .distinct()
    )
    baskets = lines.groupBy(*BASKET_KEY).agg(F.count("*").alias("size"))
    basket_count, max_basket_size = baskets.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()

    frequent_items = (
        lines.groupBy("item_code").count().filter(F.col("count") >= min_support)
    )
    items = number_rows(frequent_items, [F.desc("count"), "item_code"]).select(
        F.col("position").alias("item"),
        "item_code",
        F.struct("item_code", "count").alias("facts"),
    )
    basket_items = lookup_join(lines, items, ["item_code"]).select(*BASKET_ITEM_KEY)
    if max_basket_size > large_basket_threshold:
        large_baskets = baskets.filter(F.col("size") > large_basket_threshold)
        support = _count_pair_support_with_large_baskets(
            stage(basket_items), large_baskets, min_support
        )
    else:
        support = _count_pair_support(basket_items)

    pairs = support.filter(F.col("baskets") >= min_support)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, items.select("item", "facts").toDF(side, f"facts_{side}"), [side]
        )
    item_a = F.least("facts_a", "facts_b")
    item_b = F.greatest("facts_a", "facts_b")
    support_product = item_a["count"].cast("double") * item_b["count"]
    return pairs.select(
        item_a["item_code"].alias("item_a"),
        item_b["item_code"].alias("item_b"),
        "baskets",
        item_a["count"].alias("baskets_a"),
        item_b["count"].alias("baskets_b"),
        (F.col("baskets").cast("double") * basket_count / support_product).alias(
            "lift"
        ),
    )


def _count_pair_support(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each pair of item IDs ``a`` < ``b``."""
    block_id = F.floor(F.col("item") / BLOCK_SIZE)
    blocks = basket_items.groupBy(*BASKET_KEY, block_id).agg(
        F.sort_array(F.collect_list("item"))
    )
    lower = blocks.toDF(*BASKET_KEY, "i", "lower")
    upper = blocks.toDF(*BASKET_KEY, "j", "upper")
    has_pairs = F.array_min("lower") < F.array_max("upper")
    block_pairs = lower.join(upper.hint("merge"), BASKET_KEY).filter(has_pairs)
    return (
        repartition_for_fanout(block_pairs, *BASKET_KEY, "i", "j")
        .select(F.explode("lower").alias("a"), "upper")
        .select("a", F.explode("upper").alias("b"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )


def _count_pair_support_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_support: int
) -> DataFrame:
    sort_order = [F.desc("size"), *BASKET_KEY]
    deferred = top_n_per_group(
        lookup_join(basket_items, large_baskets, BASKET_KEY),
        ["item"],
        sort_order,
        min_support - 1,
    )
    deferred = stage(deferred.select(*BASKET_ITEM_KEY))
    remaining = stage(basket_items.join(deferred, BASKET_ITEM_KEY, "left_anti"))
    candidate_pairs = stage(_count_pair_support(remaining))

    def probe_deferred_baskets(
        side: str, other_side: str, lookup_items: DataFrame
    ) -> DataFrame:
        """Return a row per basket deferred by item ``side`` that contains item ``other_side``."""
        probes = lookup_join(
            candidate_pairs, deferred.withColumnRenamed("item", side), [side]
        )
        large_basket_items = lookup_join(
            lookup_items, large_baskets, BASKET_KEY, "left_semi"
        ).withColumnRenamed("item", other_side)
        matches = lookup_join(
            probes, large_basket_items, [*BASKET_KEY, other_side], "left_semi"
        )
        return matches.select("a", "b", F.lit(1).alias("baskets"))

    # The second lookup skips baskets deferred by both items, as the first already counts them.
    counts = union_by_name(
        candidate_pairs,
        probe_deferred_baskets("a", "b", basket_items),
        probe_deferred_baskets("b", "a", remaining),
    )
    return counts.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))
