from itertools import combinations

import numpy as np
import pytest

from clientela.llm import minhash, near_dedup, queries
from clientela.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import (
    LOWER_CASE,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, tuples


def brute_force_near_dedup(rows, width):
    def build_shingles(text):
        words = split_on_whitespace((text or "").translate(LOWER_CASE))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {" ".join(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            (rows[m][0] for m in component if rows[m][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def take_first_words(text, count):
    return " ".join(text.split()[:count])


def make_edge_case_rows():
    hub = generate_text("hub", 200)
    chain = generate_text("chain", 400).split()
    boilerplate = generate_text("shared", 80)
    texts = [
        # Star graph: these are near-duplicates of the hub (listed last) but not of each other.
        *(replace_words(hub, i, i + 50, i + 100, i + 150) for i in range(5, 45, 5)),
        hub,
        *(" ".join(chain[i : i + 104]) for i in range(0, 200, 10)),
        *(f"{boilerplate} {generate_text(seed, 4 + seed % 20)}" for seed in range(60)),
        *(replace_words(generate_text("crowd", 150), i) for i in range(150)),
        # Sharing 80 of 100 shingles meets the Jaccard threshold exactly; 79 falls below it.
        *(
            take_first_words(generate_text(n, 104), size)
            for n in range(100, 120)
            for size in (104, 83 + n % 2)
        ),
        *["Two Words", "two\nwords", "two words more", "É a", "é a"],
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    actual = tuples(queries.near_duplicates(spark, sample_dir))
    assert_same_rows(actual, brute_force_near_dedup(sample_rows, 4))


def test_stars_chains_cliques_and_threshold_pairs_match_brute_force(spark):
    result_df = find_near_duplicates(documents(spark, make_edge_case_rows())).drop(
        "text_key"
    )
    assert_same_rows(
        tuples(result_df), brute_force_near_dedup(make_edge_case_rows(), 5)
    )


def test_small_tiles_preserve_connected_components(spark, as_if_large):
    result_df = find_near_duplicates(
        documents(spark, make_edge_case_rows()), tile_nodes=4
    ).drop("text_key")
    assert_same_rows(
        tuples(result_df), brute_force_near_dedup(make_edge_case_rows(), 5)
    )


def test_skips_comparisons_for_pages_sharing_only_boilerplate(spark, monkeypatch):
    assign_tiles = near_dedup._seats
    candidate_counts = []

    def assign_tiles_spy(buckets_df, tile_nodes):
        candidate_counts.append(buckets_df.count())
        return assign_tiles(buckets_df, tile_nodes)

    monkeypatch.setattr(near_dedup, "_seats", assign_tiles_spy)
    rows = [
        (doc_id, f"{generate_text('menu', 140)} {generate_text(doc_id, 60)}")
        for doc_id in range(600)
    ]
    rows.append((600, replace_words(rows[77][1], 170)))
    duplicates_df = find_near_duplicates(documents(spark, rows), tile_nodes=10).filter(
        "NOT kept"
    )
    assert tuples(duplicates_df, "doc_id", "component_id") == [(600, 77)]
    assert candidate_counts[-1] < 100


def test_empty_corpus_returns_no_rows(spark):
    assert tuples(find_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(("shared", "passes"), [(160, True), (80, False)])
def test_sketch_filter_accepts_threshold_pairs_and_rejects_dissimilar_pairs(
    shared, passes
):
    unions = np.random.default_rng(1).integers(0, 2**64, (500, 200), np.uint64)
    set_size = (200 + shared) // 2
    a, b = (
        minhash.compute_signatures(list(side))
        for side in (unions[:, :set_size], unions[:, -set_size:])
    )
    distances = np.bitwise_count(
        minhash.compute_odd_sketches(a) ^ minhash.compute_odd_sketches(b)
    ).sum(axis=1)
    assert np.all((distances <= minhash.sketch_distance_limit(0.8)) == passes)
    assert (a == b).mean() == pytest.approx(shared / 200, abs=0.01)
    if passes:
        width = minhash.choose_band_width(0.8)
        assert (minhash.bands(a, width) == minhash.bands(b, width)).any(axis=1).all()
