"""Fuzzy matching and entity resolution for email domains, names and customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import emails
from clientela.functions.measures import total
from clientela.operators.directory import get_usable_addresses, valid_emails
from clientela.operators.summaries import get_customer_names
from clientela.plans.components import connected_components
from clientela.plans.joins import lookup_join, union_by_name, generate_tiled_pairs
from clientela.plans.similarity import find_similar_sets
from clientela.plans.staging import repartition_for_fanout, stage, stage_as_table

CODE_POINT_COUNT = 0x110000


def find_domain_typos(contacts: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Find domains one edit away from a domain with at least ``min_ratio`` times as many addresses.

    Only the most frequent domain is kept per wildcard pattern, which avoids pairwise comparison.
    No pattern can become a hot key, since domains that share one differ by a single character.
    """
    by_domain = valid_emails(contacts).groupBy(emails.domain("email").alias("domain"))
    domains = stage(
        repartition_for_fanout(
            by_domain.agg(F.count_distinct("email").alias("addresses")), "domain"
        )
    )
    rank_key = F.struct((-F.col("addresses")).alias("rank"), "domain", "addresses")
    suggestions = (
        explode_wildcard_patterns(
            domains.filter(F.col("addresses") >= min_ratio), "domain"
        )
        .groupBy("pattern")
        .agg(F.min(rank_key).alias("best"))
    )
    best_match = F.col("best")
    return (
        explode_wildcard_patterns(domains, "domain")
        .join(suggestions.hint("shuffle_hash"), "pattern")
        .filter(best_match["addresses"] >= F.col("addresses") * min_ratio)
        .filter(best_match["domain"] != F.col("domain"))
        .groupBy("domain", "addresses")
        .agg(
            F.min(best_match)["domain"].alias("suggestion"),
            F.min(best_match)["addresses"].alias("suggestion_addresses"),
        )
    )


def explode_wildcard_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per hashed wildcard ``pattern`` of ``text_col``.

    A pattern inserts a wildcard or substitutes it for one character. Two strings share a pattern
    if and only if their Levenshtein distance is at most 1. The wildcard is '@', so the input must
    not contain it.
    """
    slot = F.col("slot")
    prefix = F.left(text_col, F.shiftright(slot, 1))
    suffix = F.substr(text_col, F.shiftright(slot + 1, 1) + 1)
    slots = df.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.length(text_col) * 2))
    )
    return slots.withColumn("pattern", _digest(F.concat_ws("@", prefix, suffix))).drop(
        "slot"
    )


def _digest(text: Column) -> Column:
    """Return a 128-bit hash that keeps shuffle keys short regardless of string length."""
    return F.unhex(F.md5(text))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove all non-alphanumeric characters."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "")


def trigrams(text: Column | str) -> Column:
    """Return the sorted, distinct code point trigrams of a string that has no line breaks.

    Each trigram is losslessly encoded as an integer, because integer sets compare much faster.
    """

    def encode_trigram(gram: Column) -> Column:
        first, second, third = (
            F.ascii(F.substring(gram, i, 1)).cast("bigint") for i in (1, 2, 3)
        )
        return (first * CODE_POINT_COUNT + second) * CODE_POINT_COUNT + third

    grams = F.regexp_extract_all(text, F.lit("(?=(...))."), 1)
    return F.sort_array(F.array_distinct(F.transform(grams, encode_trigram)))


def find_similar_customer_names(
    contacts: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Find all customer pairs whose names have a trigram similarity of at least ``threshold``.

    Names are deduplicated before the search, so a name shared by many customers is processed once.
    Customers are paired only in the final step, where every pair is an output row.
    """
    normalized_name = normalize_name("customer_name").alias("name")
    customer_names = get_customer_names(contacts).select(
        "customer_code", normalized_name
    )
    customers = stage_as_table(customer_names.filter(F.length("name") >= 3))
    # The search replicates each name several times, so shuffle a numeric ID instead of the string.
    distinct_names = stage_as_table(
        repartition_for_fanout(customers, "name")
        .groupBy("name")
        .agg(F.count("*").alias("holders"))
        .withColumns(
            {"id": F.monotonically_increasing_id(), "tokens": trigrams("name")}
        )
    )
    indexed = stage_as_table(
        lookup_join(customers, distinct_names.drop("tokens"), ["name"]).drop("name")
    )
    name_ids = indexed.select("customer_code", "id")
    shared = indexed.filter(F.col("holders") > 1)
    exact_matches = generate_tiled_pairs(
        shared, ["id"], F.col("customer_code"), F.col("holders")
    )
    fuzzy_matches = (
        find_similar_sets(distinct_names, threshold)
        .join(name_ids.toDF("code_a", "a"), "a")
        .join(name_ids.toDF("code_b", "b"), "b")
    )
    code_cols = "code_a", "code_b"
    return (
        exact_matches.select("a", "b", F.lit(1.0))
        .union(
            fuzzy_matches.select(
                F.least(*code_cols), F.greatest(*code_cols), "similarity"
            )
        )
        .toDF(*code_cols, "similarity")
    )


def group_customers_by_shared_email(
    contacts: DataFrame, sales: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Assign every directory customer to its connected component in the shared-email graph.

    Each customer is linked only to the lowest customer code with the same address, so the edge
    count is linear in the row count.
    """
    addresses = stage(
        get_usable_addresses(contacts, opt_outs).select("customer_code", "email")
    )
    hubs = (
        addresses.groupBy("email")
        .agg(F.min("customer_code").alias("hub"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    components = connected_components(
        lookup_join(addresses, hubs, ["email"]).select("customer_code", "hub")
    )
    contacts_and_sales = union_by_name(
        contacts.select("customer_code", F.lit(True).alias("is_contact")),
        sales.select("customer_code", "net_amount"),
    )
    members = stage(
        contacts_and_sales.groupBy("customer_code")
        .agg(
            F.bool_or("is_contact").alias("in_directory"),
            total("net_amount").alias("revenue"),
        )
        .filter("in_directory")
        .join(components.toDF("customer_code", "root"), "customer_code", "left")
        .select(
            "customer_code",
            F.coalesce("root", "customer_code").alias("group_code"),
            "revenue",
        )
    )
    group_totals = members.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("revenue").alias("group_revenue")
    )
    return lookup_join(members.drop("revenue"), group_totals, ["group_code"])
