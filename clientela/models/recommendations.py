"""Recommend new items to each customer based on purchases by customers with similar preferences.

Customers are grouped by their favourite item, which may be any item. Each group ranks items by the
share of its members that bought them, shrunk towards the overall share for small groups. Customers
are recommended their group's top items, excluding those they already bought. The top-k is exact: a
customer who has bought ``n`` items has ``k`` new ones within the first ``n + k`` ranks, so the cost
is linear in the purchase history and no customer is scored against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.purchases import (
    filter_dated_sales,
    purchases,
    filter_lines_with_item,
)
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.ordering import number_rows, add_running_totals, top_n_per_group
from clientela.plans.staging import repartition_for_fanout, stage

CUSTOMER_ITEM_KEY = ["customer_code", "item_code"]
# Smoothing prior: each group gets this many pseudo-members who buy like the average customer.
PRIOR_MEMBERS = 5


def recommend_items(sales: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Recommend ``count`` unpurchased items to each customer who bought before ``cutoff``.

    ``score`` is the estimated share of the customer's group that has bought the item.
    """
    history = stage(
        filter_lines_with_item(filter_dated_sales(purchases(sales), cutoff))
        .groupBy(*CUSTOMER_ITEM_KEY)
        .count()
    )
    buyer_counts = history.groupBy("item_code").count()
    item_popularity = number_rows(buyer_counts, [F.desc("count"), "item_code"])
    item_popularity = item_popularity.withColumnsRenamed(
        {"position": "popularity", "count": "buyers"}
    )
    customers = stage(
        repartition_for_fanout(
            _assign_preference_groups(history, item_popularity), "customer_code"
        )
    )
    prior = F.col("buyers") * PRIOR_MEMBERS / max(customers.count(), 1)
    item_popularity = item_popularity.select(
        "item_code", "popularity", prior.alias("owners")
    )

    rank = F.explode(F.sequence(F.lit(1), F.col("items") + count)).alias("place")
    candidate_ranks = customers.select("customer_code", "taste", "size", rank)
    candidates = union_by_name(
        lookup_join(
            candidate_ranks,
            _rank_items_by_group(history, customers, item_popularity),
            ["taste", "place"],
        ),
        lookup_join(
            candidate_ranks.withColumnRenamed("place", "popularity"),
            item_popularity,
            ["popularity"],
        ),
        history,
    )
    new_items = (
        candidates.groupBy(*CUSTOMER_ITEM_KEY)
        .agg(
            F.max(F.col("owners") / (F.col("size") + PRIOR_MEMBERS)).alias("score"),
            F.min("popularity").alias("popularity"),
            F.count("count").alias("bought"),
        )
        .filter(F.col("bought") == 0)
    )
    top_items = top_n_per_group(
        new_items, ["customer_code"], [F.desc("score"), "popularity"], count
    )
    return top_items.select(
        "customer_code", F.col("rank").alias("position"), "item_code", "score"
    )


def _assign_preference_groups(
    history: DataFrame, item_popularity: DataFrame
) -> DataFrame:
    """Return each customer's item count (``items``), group (``taste``) and group ``size``.

    The group is set by the customer's most purchased item, weighted by the log of its buyer count
    to favour items with more buyers to learn from.
    """
    preference_sort_key = F.struct(-F.col("count") * F.log("buyers"), "popularity")
    customers = stage(
        lookup_join(history, item_popularity, ["item_code"])
        .groupBy("customer_code")
        .agg(
            F.count("*").alias("items"),
            F.min(preference_sort_key)["popularity"].alias("taste"),
        )
    )
    return lookup_join(
        customers, customers.groupBy("taste").agg(F.count("*").alias("size")), ["taste"]
    )


def _rank_items_by_group(
    history: DataFrame, customers: DataFrame, item_popularity: DataFrame
) -> DataFrame:
    """Rank each group's purchased items by smoothed buyer count (``owners``); ``place`` is the rank."""
    group_buyer_counts = (
        lookup_join(history, customers, ["customer_code"])
        .groupBy("taste", "item_code")
        .count()
    )
    smoothed_count = F.col("owners") + F.col("count")
    group_items = lookup_join(
        group_buyer_counts, item_popularity, ["item_code"]
    ).withColumn("owners", smoothed_count)
    ranked = add_running_totals(
        group_items, ["taste"], [F.desc("owners"), "popularity"], place=F.lit(1)
    )
    return ranked.select("taste", "place", *item_popularity.columns)
