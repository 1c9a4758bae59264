import zlib
from bisect import bisect_left, insort
from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientela.llm import queries
from clientela.llm.packing import assemble_sequences, pack_documents
from clientela.llm.packing_plan import (
    solve_pricing_problem,
    plan_sequences,
    solve_relaxation,
)
from clientela.llm.tokenizing import get_vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.test_tokens import WORD_BPE, get_reference_token_ids
from tests.support import assert_same_rows, tuples


def count_packed_sequences(lengths, capacity):
    plan = plan_sequences(np.bincount(lengths, minlength=capacity + 1))
    assert all(0 < sum(configuration) <= capacity for configuration, _ in plan)
    packed_lengths = (
        length for configuration, count in plan for length in configuration * count
    )
    assert sorted(packed_lengths) == sorted(lengths)
    return sum(count for _, count in plan)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (remaining_capacities.pop(i) if i < len(remaining_capacities) else capacity)
            - length,
        )
    return len(remaining_capacities)


def assert_packed(actual, rows, capacity):
    """Assert that chunks match the input rows and are contiguous. Return the sequence count."""
    expected, sequence_lengths = [], Counter()
    for doc_id, text in rows:
        token_ids = np.array(get_reference_token_ids(WORD_BPE, text, 1), "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    assert_same_rows([row[:5] for row in actual], expected)
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-2:]):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(max_examples=60, deadline=None, database=None)
@given(st.sampled_from([1, 7, 100, 300]), st.lists(st.floats(0, 1), max_size=40))
def test_plan_uses_each_chunk_exactly_once(capacity, fractions):
    lengths = np.array(
        [max(round(fraction * capacity), 1) for fraction in fractions], int
    )
    assert (
        count_packed_sequences(lengths, capacity)
        <= best_fit_decreasing(lengths, capacity) + 1
    )


def test_linear_program_beats_best_fit_decreasing_on_adversarial_input():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert best_fit_decreasing(lengths, 100) == 110
    assert sum(
        solve_relaxation(np.bincount(lengths, minlength=101)).values()
    ) == pytest.approx(90)
    assert count_packed_sequences(lengths, 100) == 90


def test_pricing_problem_selects_highest_value_configuration():
    assert solve_pricing_problem(np.array([0, 0, 0, 4, 5, 0, 0, 8.5, 0, 0, 0])) == (
        4,
        3,
        3,
    )


def test_plan_stays_compact_for_billions_of_chunks():
    counts = np.zeros(4097, np.int64)
    counts[100:3000:7] = 10**9
    plan = plan_sequences(counts)
    assert len(plan) < 5000
    assert sum(count for _, count in plan) < 1.005 * (counts @ np.arange(4097)) / 4096


def test_query_uses_minimum_number_of_sequences(spark, sample_dir, sample_rows):
    actual = tuples(queries.packed_sequences(spark, sample_dir))
    assert assert_packed(actual, sample_rows, 4096) == ceil(
        sum(row[3] for row in actual) / 4096
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, *enumerate(["the same length"] * 300)], []]
)
def test_edge_cases_are_packed_and_assembled(spark, as_if_large, rows):
    chunks_df = pack_documents(
        documents(spark, rows), get_vocabulary_path(WORD_BPE), 1, capacity=501
    )
    sequence_count = assert_packed(
        tuples(chunks_df.withColumn("ids", F.crc32("ids"))), rows, 501
    )
    sequences = dict(tuples(assemble_sequences(chunks_df), "sequence_id", "ids"))
    assert len(sequences) == sequence_count
    for token_ids, sequence_id, offset in tuples(
        chunks_df, "ids", "sequence_id", "offset"
    ):
        assert sequences[sequence_id].startswith(token_ids, 4 * offset)
