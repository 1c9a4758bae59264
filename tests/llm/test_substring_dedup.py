import random

import pytest

from clientela.llm import queries, substring_dedup
from clientela.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    run_reference_sql,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, tuples


def brute_force_substring_dedup(rows, window):
    min_rank_by_ngram = {}
    doc_ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    words_per_doc = [split_on_whitespace(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_per_doc
    ]
    for rank, ngrams in zip(doc_ranks, ngrams_per_doc):
        for ngram in ngrams:
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    for (doc_id, _), rank, words, ngrams in zip(
        rows, doc_ranks, words_per_doc, ngrams_per_doc
    ):
        starts = [
            i for i, ngram in enumerate(ngrams) if min_rank_by_ngram[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = (
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), " ".join(kept_words)


def test_query_matches_reference_sql(spark, sample_dir, sample):
    actual = tuples(queries.repeated_passages(spark, sample_dir))
    assert_same_rows(actual, run_reference_sql("repeated_passages", **sample))


@pytest.mark.parametrize("shards", [1, 30])
def test_removes_full_windows_at_any_offset_and_keeps_shorter_matches(spark, shards):
    rows = list(EDGE_CASE_ROWS)
    for case in range(98):
        passage = generate_text(f"passage {case}", 12 + case % 2)
        for doc_id, prefix_len in ((case, case // 2 % 7), (100 + case, case // 14)):
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, prefix_len)}\n{passage} {generate_text(-doc_id, case % 3)}",
                )
            )
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), shards=shards
    ).drop("repeats")
    assert_same_rows(tuples(deduped_df), brute_force_substring_dedup(rows, 13))


@pytest.mark.parametrize("window", [1, 2, 8, 13])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), window, shards=5
    ).drop("repeats")
    assert_same_rows(tuples(deduped_df), brute_force_substring_dedup(rows, window))


def test_repeats_are_reported_as_maximal_spans(spark):
    passage = generate_text("passage", 60)
    rows = [(1, passage), (2, f"one two {passage} three {passage}"), (3, passage)]
    deduped_df = remove_duplicate_substrings(documents(spark, rows), shards=1)
    actual = tuples(deduped_df, "doc_id", "repeats", "kept_text")
    assert sorted(actual) == [
        (1, [], passage),
        (2, [(2, 62), (63, 123)], "one two three"),
        (3, [(0, 60)], ""),
    ]


def test_identical_rows_are_deduplicated_before_sharding(
    spark, as_if_large, monkeypatch
):
    original_cut_in_shards = substring_dedup._cut_in_shards
    input_row_counts = []

    def spy_cut_in_shards(df, window, shards):
        input_row_counts.append(df.count())
        return original_cut_in_shards(df, window, shards)

    monkeypatch.setattr(substring_dedup, "_cut_in_shards", spy_cut_in_shards)
    passage = generate_text("flood", 200)
    rows = [(7, passage), (None, f"{passage} and more")] * 1000 + [
        (8, f"so {passage}"),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, rows)).drop("repeats")
    assert_same_rows(tuples(deduped_df), brute_force_substring_dedup(rows, 13))
    assert input_row_counts == [3 + len(EDGE_CASE_ROWS)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a"), (2, " ")]])
def test_handles_corpora_without_a_full_window(spark, rows):
    deduped_df = remove_duplicate_substrings(documents(spark, rows)).drop("repeats")
    assert_same_rows(tuples(deduped_df), brute_force_substring_dedup(rows, 13))
