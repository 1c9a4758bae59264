"""Detect benchmark contamination with a prefix-filtered set join, using only built-in functions.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A text that contains the window contains all of its shingles, so only the rarest one is needed as
the join key. This avoids joining on common boilerplate whenever the window has a rarer shingle.
The shingle's offset determines the candidate start position. Candidates that extend outside the
document are discarded, and the rest are verified word for word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    materialise,
    texts,
    exclude_docs,
)
from clientela.llm.wording import pattern_shingles, text_shingles, word_count, words
from clientela.plans.joins import lookup_join

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATION_THRESHOLD_PERCENT = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    Each output row has ``n_words``, the ``spans`` (``start``, ``length``) that match a window, the
    number of words they cover (``n_hit``) and the distinct ``item_ids`` as sorted strings.
    ``contaminated`` is true if at least one word, and at least ``percent`` percent of all words,
    are covered. Null or empty texts and items have no words and never match. An item with a null
    id counts towards ``n_hit`` but is omitted from ``item_ids``.
    """
    overlaps = _find_overlaps(docs, benchmark, window_size).drop("n_words")
    overlaps = broadcast_if_small(overlaps, F.size("spans") + F.size("item_ids"))
    word_counts = texts(docs).select(*ROW_KEY, word_count("text").alias("n_words"))
    array_defaults = {
        name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
    }
    return (
        lookup_join(word_counts, overlaps, ROW_KEY, "left")
        .withColumns({**array_defaults, "n_hit": F.zeroifnull("n_hit")})
        .withColumn("contaminated", _is_contaminated(percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    return exclude_docs(
        docs,
        _find_overlaps(docs, benchmark, window_size).filter(_is_contaminated(percent)),
    )


def _is_contaminated(percent: int) -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return spans, item ids and word counts for documents that contain a benchmark window."""
    windows = materialise(_build_benchmark_windows(benchmark, window_size))
    candidates = broadcast_if_small(
        _find_candidate_positions(docs, windows), F.size("places")
    )

    def with_words(span: Column) -> Column:
        return span.withField(
            "words", F.slice("all_words", span["start"] + 1, span["length"])
        )

    passages = (
        lookup_join(texts(docs), candidates, ROW_KEY)
        .withColumn("all_words", words("text"))
        .withColumn("n_words", F.size("all_words").cast("bigint"))
        .select(*ROW_KEY, "n_words", F.inline(F.transform("places", with_words)))
    )
    matches = lookup_join(
        passages, broadcast_if_small(windows, F.size("words")), ["words"]
    )
    covered_positions = F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
    )
    return (
        matches.groupBy(*ROW_KEY, "n_words")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "n_hit",
            F.size(F.array_distinct(F.flatten(covered_positions))).cast("bigint"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct sliding windows of each item as ``item_id`` and ``words``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), words("text").alias("all_words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all_words") - window_size + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.slice("all_words", start, window_size)
    )
    non_empty_items = items.filter(F.size("all_words") > 0)
    return non_empty_items.select(
        "item_id", F.explode(windows).alias("words")
    ).distinct()


def _find_candidate_positions(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's ``places``: in-bounds spans that match a window's rarest shingle."""
    distinct_windows = windows.select(
        "words", F.size("words").alias("length")
    ).distinct()
    short_lengths = (
        distinct_windows.select("length")
        .filter(F.col("length") < SHINGLE_WORDS)
        .distinct()
    )
    widths = [SHINGLE_WORDS, *(row.length for row in short_lengths.collect())]
    window_shingles = pattern_shingles(
        distinct_windows, SHINGLE_WORDS, "words", "length"
    )

    tokenized = (
        texts(docs)
        .withColumn("words", words("text"))
        .withColumn("n_words", F.size("words"))
    )
    shingle_keys = broadcast_if_small(window_shingles.select("shingle").distinct())
    doc_shingles = materialise(
        text_shingles(tokenized, widths, *ROW_KEY, "n_words").join(
            shingle_keys, "shingle", "semi"
        )
    )
    frequencies = doc_shingles.groupBy("shingle").count()

    sort_key = F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset")
    prefixes = (
        lookup_join(window_shingles, frequencies, ["shingle"], "left")
        .groupBy("words", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(F.col("rarest.count") > 0)
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )
    start = F.col("position") - F.col("offset")
    return (
        doc_shingles.join(broadcast_if_small(prefixes), "shingle")
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("places"))
    )
