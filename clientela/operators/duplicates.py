"""Entity resolution: merge the customer codes of the same company into master records.

A blocking key (``clue``) is an email address, an item, or the empty key. Customers with the same
name and blocking key are linked to one representative (``centre``), and representatives with
similar names and the same key are linked to each other. The link count therefore scales with the
keys that customers have, however many share one. Representatives are chosen by their items and
emails rather than by code. Each link is scored on names, shared emails and common items, and
links that reach the merge threshold are clustered into connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.measures import first_non_empty_name, total
from clientela.operators.directory import valid_emails
from clientela.operators.matching import (
    normalize_name,
    trigrams,
    explode_wildcard_patterns,
)
from clientela.operators.purchases import purchases, filter_lines_with_item
from clientela.plans.components import connected_components
from clientela.plans.joins import BROADCAST_KEYS, lookup_join, union_by_name
from clientela.plans.similarity import jaccard, find_similar_sets
from clientela.plans.staging import repartition_for_fanout, stage, stage_as_table

# Legal forms with the dots removed. They are ignored because they do not identify a company.
LEGAL_FORM_PATTERN = r"\b(srls?|spa|snc|sas|soc coop|scarl|gmbh|ltd)\b"
# Below this length, a one-character difference is as likely a different name as a typo.
LONG_NAME_LENGTH = 10
MIN_NAME_LENGTH = 3
NAME_SIMILARITY_THRESHOLD = 0.7
# A single-character typo removes at most this many trigrams from a name, and adds at most as many.
TRIGRAMS_PER_TYPO = 3
# Minimum overlap for purchase histories to match: item count and fraction of the shorter list.
SHARED_ITEMS, SHARED_ITEM_SHARE = 3, 0.5

EVIDENCE_POINTS = {
    "same_name": 2,
    "similar_name": 2,
    "missing_name": 1,
    "same_habits": 1,
}
# Bonus divided by the name's frequency, as a rare name is stronger evidence than a placeholder.
RARE_NAME_POINTS = 3
# Divided by the number of distinct names using the email (at least two). An accountant's address
# then scores almost nothing, while a company's own scores the same for any number of codes.
SHARED_EMAIL_POINTS = 4
MERGE_THRESHOLD = 3
LINK_KEY = ["code_a", "code_b"]
EMPTY_BLOCKING_KEY = ""
CUSTOMER_ITEM_KEY = ["customer_code", "item_code"]


def build_master_records(
    contacts: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Map every customer found in any export to its master record.

    The master is the cluster member with the most lines. It provides the ``master_code`` and, if it
    has one, the name. ``evidence`` explains why a customer was merged, and is ``''`` if it was not.
    """
    customers = stage_as_table(_build_customer_profiles(contacts, sales, orders))
    scored_links = score_candidate_links(customers, contacts, sales, orders)
    roots, links = _cluster_customers(
        stage(scored_links.filter(F.col("points") >= MERGE_THRESHOLD))
    )
    best_evidence = (
        links.withColumn("customer_code", F.explode(F.array(*LINK_KEY)))
        .groupBy("customer_code")
        .agg(F.max(F.struct("points", "evidence"))["evidence"].alias("evidence"))
    )
    members = stage_as_table(
        customers.join(roots, "customer_code", "left")
        .join(best_evidence, "customer_code", "left")
        .withColumn("root", F.coalesce("root", "customer_code"))
    )
    precedence = F.struct(-F.col("lines"), "customer_code")
    masters = members.groupBy("root").agg(
        F.min_by("customer_code", precedence).alias("master_code"),
        first_non_empty_name(precedence).alias("master_name"),
        F.count("*").alias("merged_codes"),
        F.sum("revenue").alias("master_revenue"),
        F.sum("backlog").alias("master_backlog"),
    )
    member_details = members.select(
        "customer_code", "customer_name", "evidence", "root"
    )
    return lookup_join(member_details.fillna({"evidence": ""}), masters, ["root"]).drop(
        "root"
    )


def _cluster_customers(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cluster ``root`` of each merged customer, and the accepted links.

    An unnamed customer matches any name, so it must not bridge clusters. It is assigned to a
    cluster only if all of its links point to that cluster.
    """
    named_links = links.filter(F.col("nameless").isNull())
    roots = connected_components(named_links.select(*LINK_KEY)).toDF(
        "customer_code", "root"
    )
    named_code = F.coalesce(F.nullif("code_a", "nameless"), "code_b")
    unnamed_links = links.dropna(subset="nameless").withColumn(
        "customer_code", named_code
    )
    cluster_id = F.coalesce("root", "customer_code")
    unnamed_roots = stage(
        lookup_join(unnamed_links, roots, ["customer_code"], "left")
        .groupBy("nameless")
        .agg(
            F.when(F.min(cluster_id) == F.max(cluster_id), F.min(cluster_id)).alias(
                "root"
            )
        )
        .dropna()
    )
    return roots.union(unnamed_roots), named_links.union(
        links.join(unnamed_roots, "nameless").select(*links.columns)
    )


def score_candidate_links(
    customers: DataFrame, contacts: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return candidate duplicate pairs with their ``evidence`` and match score (``points``).

    At most one customer in a pair is unnamed, in which case ``nameless`` holds its code.
    """
    customer_emails = stage_as_table(
        valid_emails(contacts).select("customer_code", "email").distinct()
    )
    name_counts = stage_as_table(
        customers.groupBy("core").agg(F.count("*").alias("namesakes"))
    )
    similar_names = stage_as_table(_find_similar_names(name_counts))
    candidates = stage_as_table(
        _candidates(customers, name_counts, similar_names, customer_emails)
    )
    candidate_codes = candidates.select("customer_code")
    if candidate_codes.count() <= BROADCAST_KEYS:
        candidate_codes = F.broadcast(candidate_codes)

    def filter_to_candidates(df: DataFrame) -> DataFrame:
        return lookup_join(df, candidate_codes, ["customer_code"], "left_semi")

    item_lines = (
        purchases(sales)
        .select(*CUSTOMER_ITEM_KEY)
        .union(orders.select(*CUSTOMER_ITEM_KEY))
    )
    items = stage_as_table(
        filter_to_candidates(filter_lines_with_item(item_lines).distinct())
    )
    item_counts = items.groupBy("customer_code").agg(F.count("*").alias("items"))
    features = stage_as_table(
        candidates.join(item_counts, "customer_code", "left").fillna({"items": 0})
    )
    customer_keys = stage_as_table(
        _assign_blocking_keys(features, items, filter_to_candidates(customer_emails))
    )

    links = (
        _generate_candidate_links(customer_keys, similar_names)
        .groupBy(*LINK_KEY, "names")
        .agg(F.max("worth").alias("worth"))
    )
    for side in ("a", "b"):
        columns = (f"{name}_{side}" for name in ("code", "core", "namesakes", "items"))
        side_features = features.select(
            "customer_code", "core", "namesakes", "items"
        ).toDF(*columns)
        links = lookup_join(links, side_features, [f"code_{side}"])
    links = stage(repartition_for_fanout(links, *LINK_KEY))
    unnamed_codes = (
        F.when(F.col(f"core_{side}") == "", F.col(f"code_{side}"))
        for side in ("a", "b")
    )

    min_common_items = F.greatest(
        F.lit(SHARED_ITEMS), F.least("items_a", "items_b") * SHARED_ITEM_SHARE
    )
    item_evidence = F.when(F.col("common_items") >= min_common_items, "same_habits")
    email_evidence = F.when(F.col("worth") > 0, "shared_mailbox")
    rarity_bonus = RARE_NAME_POINTS / F.greatest("namesakes_a", "namesakes_b")
    points_by_evidence = F.create_map(
        *(F.lit(part) for entry in EVIDENCE_POINTS.items() for part in entry)
    )
    score_components = (
        points_by_evidence[F.col("names")],
        F.when(F.col("names") == "same_name", rarity_bonus),
        F.col("worth"),
        points_by_evidence[item_evidence],
    )
    return links.join(_find_common_items(links, items), LINK_KEY, "left").select(
        *LINK_KEY,
        F.concat_ws(", ", "names", email_evidence, item_evidence).alias("evidence"),
        sum(map(F.zeroifnull, score_components)).alias("points"),
        F.coalesce(*unnamed_codes).alias("nameless"),
    )


def _find_common_items(links: DataFrame, items: DataFrame) -> DataFrame:
    """Count common items per link, probing the longer list with the shorter to limit fan-out."""
    size_keys = [
        F.struct(F.col(f"items_{side}"), F.col(f"code_{side}")) for side in ("a", "b")
    ]
    size_keys = [key.cast("struct<items: bigint, code: string>") for key in size_keys]
    oriented_links = links.filter(F.least(*size_keys)["items"] >= SHARED_ITEMS).select(
        *LINK_KEY,
        F.least(*size_keys)["code"].alias("smaller"),
        F.greatest(*size_keys)["code"].alias("customer_code"),
    )
    probes = oriented_links.join(items.toDF("smaller", "item_code"), "smaller")
    common_items = lookup_join(probes, items, CUSTOMER_ITEM_KEY, "left_semi")
    return common_items.groupBy(*LINK_KEY).agg(F.count("*").alias("common_items"))


def _build_customer_profiles(
    contacts: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per code with its name, normalised name (``core``), line count and amounts."""
    customer_cols = ["customer_code", "customer_name"]
    sources = [
        contacts.select(*customer_cols, "row_id"),
        sales.select(*customer_cols, "row_id", F.col("net_amount").alias("revenue")),
        orders.select(*customer_cols, "row_id", F.col("open_amount").alias("backlog")),
    ]
    amounts = total("revenue").alias("revenue"), total("backlog").alias("backlog")
    name_without_dots = F.replace(F.lower("customer_name"), F.lit("."))
    return (
        union_by_name(
            *(
                df.withColumn("source", F.lit(priority))
                for priority, df in enumerate(sources)
            )
        )
        .groupBy(*customer_cols, "source")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("rows"), *amounts)
        .groupBy("customer_code")
        .agg(
            first_non_empty_name(F.struct("source", "row_id")).alias("customer_name"),
            total("rows", F.col("source") > 0).alias("lines"),
            *amounts,
        )
        .withColumn(
            "core",
            normalize_name(F.regexp_replace(name_without_dots, LEGAL_FORM_PATTERN, "")),
        )
    )


def _candidates(
    customers: DataFrame,
    name_counts: DataFrame,
    similar_names: DataFrame,
    customer_emails: DataFrame,
) -> DataFrame:
    """Return match candidates with their normalised name (``core``) and its count (``namesakes``).

    A candidate has the same or a similar name as another (``has_lookalike``), or shares an email.
    """
    matched_names = union_by_name(
        similar_names.select(F.explode(F.array("a", "b")).alias("core")),
        name_counts.filter((F.col("core") != "") & (F.col("namesakes") > 1)).select(
            "core"
        ),
    )
    customer_names = customers.select("customer_code", "core")
    name_candidates = lookup_join(
        customer_names, matched_names.distinct(), ["core"], "left_semi"
    )
    # Hash collisions are harmless: they only add candidates.
    hashed_emails = customer_emails.withColumn("email", F.xxhash64("email"))
    shared_emails = hashed_emails.groupBy("email").count().filter(F.col("count") > 1)
    candidates = union_by_name(
        name_candidates.select("customer_code", F.lit(True).alias("has_lookalike")),
        lookup_join(hashed_emails, shared_emails, ["email"], "left_semi").withColumn(
            "has_lookalike", F.lit(False)
        ),
    )
    candidate_flags = candidates.groupBy("customer_code").agg(
        F.bool_or("has_lookalike").alias("has_lookalike")
    )
    return lookup_join(
        customer_names.join(candidate_flags, "customer_code"), name_counts, ["core"]
    )


def _assign_blocking_keys(
    candidates: DataFrame, items: DataFrame, customer_emails: DataFrame
) -> DataFrame:
    """Return a row per customer and blocking key, with ``core`` and a ranking key (``standing``).

    A customer whose name matches no other can only be linked by email.
    """
    name_candidates = candidates.filter("has_lookalike").select("customer_code")
    candidate_items = lookup_join(
        items, name_candidates, ["customer_code"], "left_semi"
    )
    blocking_keys = union_by_name(
        name_candidates.withColumn("clue", F.lit(EMPTY_BLOCKING_KEY)),
        candidate_items.withColumn("clue", F.concat(F.lit("item "), "item_code")),
        customer_emails.withColumn("clue", F.concat(F.lit("mailbox "), "email")),
    )
    # The customer code only breaks ties between customers with identical blocking keys.
    key_set_hash = F.bit_xor(F.xxhash64("clue"))
    ranking_cols = F.count("item_code"), F.count("email"), key_set_hash, "customer_code"
    profiles = (
        blocking_keys.groupBy("customer_code")
        .agg(F.struct(*ranking_cols).alias("standing"))
        .join(candidates.select("customer_code", "core"), "customer_code")
    )
    is_email = F.col("email").isNotNull().alias("is_mailbox")
    return lookup_join(
        blocking_keys.select("customer_code", "clue", is_email),
        profiles,
        ["customer_code"],
    )


def _generate_candidate_links(
    customer_keys: DataFrame, similar_names: DataFrame
) -> DataFrame:
    """Return links with their name match type (``names``) and shared email score (``worth``)."""
    has_name = F.col("core") != ""
    representatives = stage_as_table(
        customer_keys.filter(has_name)
        .groupBy("core", "clue", "is_mailbox")
        .agg(F.max("standing")["customer_code"].alias("centre"))
    )
    email_score = (SHARED_EMAIL_POINTS / F.greatest(F.count("*"), F.lit(2))).alias(
        "worth"
    )
    email_scores = representatives.filter("is_mailbox").groupBy("clue").agg(email_score)
    representatives = stage_as_table(
        lookup_join(representatives, email_scores, ["clue"], "left").drop("is_mailbox")
    )
    members = customer_keys.select("customer_code", "core", "clue")

    is_matchable = (F.length("core") >= MIN_NAME_LENGTH) | (
        F.col("clue") != EMPTY_BLOCKING_KEY
    )
    same_name_links = lookup_join(
        members.filter(is_matchable), representatives, ["core", "clue"]
    )
    # Prune emails that score too low for an unnamed customer's link to reach the merge threshold.
    eligible_representatives = representatives.filter(
        F.col("worth")
        + EVIDENCE_POINTS["missing_name"]
        + EVIDENCE_POINTS["same_habits"]
        >= MERGE_THRESHOLD
    )
    unnamed_links = lookup_join(
        members.filter(~has_name), eligible_representatives.drop("core"), ["clue"]
    )
    similar_name_probes = lookup_join(
        representatives,
        _orient_pairs_by_key_count(similar_names, representatives),
        ["core"],
    ).select(
        F.col("centre").alias("customer_code"),
        F.col("other").alias("core"),
        "clue",
        "names",
    )
    links = union_by_name(
        same_name_links.withColumn("names", F.lit("same_name")),
        unnamed_links.withColumn("names", F.lit("missing_name")),
        lookup_join(similar_name_probes, representatives, ["core", "clue"]),
    )
    endpoint_cols = "customer_code", "centre"
    ordered_links = links.select(
        F.least(*endpoint_cols), F.greatest(*endpoint_cols), "names", "worth"
    )
    return ordered_links.toDF(*LINK_KEY, "names", "worth").filter(
        F.col("code_a") != F.col("code_b")
    )


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return name pairs ``a`` < ``b`` that match by edit distance or trigram similarity."""
    eligible_names = repartition_for_fanout(
        names.filter(F.length("core") >= MIN_NAME_LENGTH).select("core"), "core"
    )
    # The similarity joins replicate each name many times, so shuffle a numeric ID instead.
    names_with_ids = eligible_names.withColumn("id", F.monotonically_increasing_id())
    name_tokens = stage_as_table(names_with_ids.withColumn("tokens", trigrams("core")))
    # Names with many trigrams still meet the threshold after a typo, so need no wildcard patterns.
    token_count = F.size("tokens")
    short_names = name_tokens.filter(
        (token_count - TRIGRAMS_PER_TYPO) / (token_count + TRIGRAMS_PER_TYPO)
        < NAME_SIMILARITY_THRESHOLD
    )
    # Names sharing a pattern differ by one character, so the alphabet size bounds the pairs per
    # pattern. Hash collisions only add comparisons.
    patterns = explode_wildcard_patterns(short_names, "core").select(
        "id", F.xxhash64("pattern")
    )
    left, right = (patterns.toDF(side, "pattern") for side in ("a", "b"))
    typo_candidates = left.join(right.hint("merge"), "pattern")
    pairs = union_by_name(
        typo_candidates.filter("a < b"),
        find_similar_sets(name_tokens, NAME_SIMILARITY_THRESHOLD),
    ).select("a", "b")

    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, name_tokens.select("id", "core").toDF(side, f"core_{side}"), [side]
        )
    name_a = F.least("core_a", "core_b")
    name_b = F.greatest("core_a", "core_b")
    has_same_digits = F.regexp_replace(name_a, r"\D+", "") == F.regexp_replace(
        name_b, r"\D+", ""
    )
    is_long = F.least(F.length(name_a), F.length(name_b)) >= LONG_NAME_LENGTH
    is_typo = (F.levenshtein(name_a, name_b, 1) == 1) & has_same_digits
    match_type = F.when(is_typo & is_long, "same_name").when(
        is_typo
        | (jaccard(trigrams(name_a), trigrams(name_b)) >= NAME_SIMILARITY_THRESHOLD),
        "similar_name",
    )
    return (
        pairs.select(name_a, name_b, match_type)
        .toDF("a", "b", "names")
        .dropna()
        .distinct()
    )


def _orient_pairs_by_key_count(
    name_pairs: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each name pair as ``core`` and ``other``, where ``core`` has fewer blocking keys."""
    key_counts = representatives.groupBy("core").agg(
        F.struct(F.count("*"), "core").alias("size")
    )
    for side in ("a", "b"):
        name_pairs = lookup_join(
            name_pairs, key_counts.toDF(side, f"size_{side}"), [side]
        )
    return name_pairs.select(
        F.least("size_a", "size_b")["core"].alias("core"),
        F.greatest("size_a", "size_b")["core"].alias("other"),
        "names",
    )
