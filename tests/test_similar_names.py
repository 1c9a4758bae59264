"""Searching for similar customer names. The names are made up for the test."""

import random
from itertools import combinations

from clientela.operators.matching import find_similar_customer_names
from tests.staged import run_and_measure_staging
from tests.support import assert_same_rows, tuples

SYLLABLES = [
    onset + vowel for onset in ("b", "cr", "d", "l", "m", "st") for vowel in "aeiou"
]


def make_contacts_df(spark, names):
    rows = [(i, f"{i:05}", name) for i, name in enumerate(names)]
    return spark.createDataFrame(
        rows, "row_id bigint, customer_code string, customer_name string"
    )


def brute_force_similar_pairs(names):
    trigram_sets = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    pairs = combinations(enumerate(trigram_sets), 2)
    scored_pairs = (
        (f"{i:05}", f"{j:05}", len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if a & b
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.7]


def test_staging_size_is_bounded_for_names_with_common_syllables(spark):
    rng, sample_size = random.Random(6), 1000
    names = [
        f"officine{''.join(rng.choices(SYLLABLES, k=4))}srl" for _ in range(20_000)
    ]
    contacts_df = make_contacts_df(spark, names)
    rows, staged_bytes = run_and_measure_staging(
        spark, lambda: find_similar_customer_names(contacts_df)
    )
    expected = brute_force_similar_pairs(names[:sample_size])
    assert expected
    assert_same_rows(
        [tuple(row) for row in rows if int(row.code_b) < sample_size], expected
    )
    assert staged_bytes < 120 * len(names)


def test_different_spellings_with_identical_trigrams_have_similarity_one(spark):
    names = ["abab", "abab", "baba", "ababab", "aaa", "aaaa", "aaaa", "ab", "ab", ""]
    actual = tuples(find_similar_customer_names(make_contacts_df(spark, names)))
    assert_same_rows(actual, brute_force_similar_pairs(names))
