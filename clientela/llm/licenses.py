"""Detect licence text by diagonal voting, using only built-in functions.

Document word shingles are joined to template shingles. Each match votes for a diagonal: its
position in the document minus its offset in the template. A verbatim occurrence puts all its votes
on one diagonal. Insertions and deletions shift later votes to neighbouring diagonals, so those are
merged. Spans with enough votes are then verified against the template by edit distance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm.corpus import ROW_KEY, broadcast_if_small, texts
from clientela.llm.license_templates import TEMPLATES, LicenseTemplate
from clientela.llm.wording import pattern_shingles, text_shingles, word_count, words
from clientela.plans.joins import lookup_join
from clientela.plans.projection import with_pushdown_barrier


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    shingle_words: int = 3,
    max_drift: int = 4,
    min_vote_ratio: float = 0.3,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return each document's ``n_words`` and its licence ``matches``, sorted by position.

    A match has zero-based ``start`` and exclusive ``end`` word offsets, the ``template`` index, its
    ``label`` and a ``similarity`` of 1 minus the normalised Levenshtein distance. Exact templates
    match every occurrence, including overlapping ones. Fuzzy templates need ``min_vote_ratio`` of
    their shingles within ``max_drift`` diagonals of the peak (the earliest, on ties), and must then
    reach ``min_similarity``. A null or empty text has no words and no matches.
    """
    template_array = F.transform(
        F.array(*(F.struct(*map(F.lit, template)) for template in templates)).cast(
            "array<struct<label string, text string, exact boolean>>"
        ),
        lambda template: template.withField("words", words(template["text"])),
    )
    template_rows = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(template_array)
    )
    patterns = template_rows.select(
        F.col("pos").alias("template"),
        "col.exact",
        "col.words",
        F.size("col.words").alias("size"),
    )
    widths = {min(size, shingle_words) for (size,) in patterns.select("size").collect()}
    if min(widths, default=0) < 1:
        raise ValueError("a scan needs templates, and each of them needs a word")

    tokenized = texts(docs).select(*ROW_KEY, words("text").alias("words"))
    template_shingles = pattern_shingles(
        patterns, shingle_words, "template", "exact", "size"
    )
    # The templates come from an in-memory list on the driver, which bounds the broadcast size.
    votes = text_shingles(tokenized, widths, *ROW_KEY).join(
        F.broadcast(template_shingles), "shingle"
    )
    spans = broadcast_if_small(
        _select_candidate_spans(votes, shingle_words, max_drift, min_vote_ratio),
        F.size("spans"),
    )

    def score_span(span: Column) -> Column:
        template = template_array[span["template"]]
        template_text = F.array_join(template["words"], " ")
        span_text = F.array_join(
            F.slice("words", span["start"] + 1, span["end"] - span["start"]), " "
        )
        distance = F.levenshtein(span_text, template_text) / F.greatest(
            F.length(span_text), F.length(template_text)
        )
        return span.withField("label", template["label"]).withField(
            "similarity", 1 - distance
        )

    def meets_threshold(match: Column) -> Column:
        is_exact = template_array[match["template"]]["exact"]
        return match["similarity"] >= F.when(is_exact, 1.0).otherwise(min_similarity)

    matches = F.filter(
        F.transform(F.coalesce("spans", F.array()), score_span), meets_threshold
    )
    candidate_words = F.when(F.col("spans").isNotNull(), words("text"))
    candidates = with_pushdown_barrier(
        lookup_join(texts(docs), spans, ROW_KEY, "left").withColumn(
            "words", candidate_words
        )
    )
    return candidates.select(
        *ROW_KEY, word_count("text").alias("n_words"), matches.alias("matches")
    )


def _select_candidate_spans(
    votes: DataFrame, width: int, max_drift: int, min_vote_ratio: float
) -> DataFrame:
    """Return each document's candidate ``spans`` around diagonals with a local peak in votes."""
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    diagonals = votes.groupBy(*ROW_KEY, "template", "exact", "size", diagonal).agg(
        F.collect_set("offset").alias("offsets"),
        F.min("position").alias("start"),
        F.max(F.col("position") + F.least("size", F.lit(width))).alias("end"),
    )
    # Diagonals of an exact template are never merged, since each is a separate occurrence.
    drift_window = (
        Window.partitionBy(
            *ROW_KEY, "template", F.when(F.col("exact"), F.col("diagonal"))
        )
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    rank_key = F.struct(
        F.size("offsets").alias("votes"), (-F.col("diagonal")).alias("earliness")
    )
    matched_offsets = F.array_distinct(
        F.flatten(F.collect_list("offsets").over(drift_window))
    )
    merged = diagonals.repartition(*ROW_KEY).select(
        *ROW_KEY,
        "template",
        "exact",
        F.min("start").over(drift_window).alias("start"),
        F.max("end").over(drift_window).alias("end"),
        (rank_key == F.max(rank_key).over(drift_window)).alias("is_peak"),
        (
            F.size(matched_offsets) / F.greatest(F.col("size") - width + 1, F.lit(1))
        ).alias("share"),
    )
    required_ratio = F.when(F.col("exact"), 1.0).otherwise(min_vote_ratio)
    return (
        merged.filter(F.col("is_peak") & (F.col("share") >= required_ratio))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "template"))).alias(
                "spans"
            )
        )
    )
