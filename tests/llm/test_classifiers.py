"""Quality and toxicity on unseen documents. The junk and the insults are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clientela.llm import queries
from clientela.llm.block_max import BlockMaxIndex
from clientela.llm.boosting import fit_boosted_trees
from clientela.llm.quality import (
    FEATURE_NAMES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from clientela.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import assert_same_rows, tuples

CLASSIFIERS = {
    "quality": (queries.quality_scores, train_quality_model, score_quality, (3, 1)),
    "toxic": (queries.toxicity_scores, train_toxicity_model, score_toxicity, (5, 0)),
}
INSULTS = ["grumpkin", "snarfle", "blorch"]


def is_held_out(doc_id, label):
    num_folds, held_out_fold = CLASSIFIERS[label][-1]
    return zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold


@pytest.mark.parametrize(("label", "least"), [("quality", 0.98), ("toxic", 0.85)])
def test_both_classes_meet_min_recall_on_held_out_documents(
    spark, samples, label, least
):
    data_dir = f"{samples}/sf0.1"
    true_labels = dict(tuples(queries.read_labels(spark, data_dir, label)))
    scores = CLASSIFIERS[label][0](spark, data_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, label) for row in scores)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in true_labels]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == value
                    for r in held_out
                    if true_labels[r.doc_id] == value
                ]
            )
            >= least
        )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out]) < 0.02
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, sample, tmp_path, label
):
    labels_pdf = sample["labels"].to_pandas()
    held_out_mask = labels_pdf.doc_id.map(lambda doc_id: is_held_out(doc_id, label))
    labels_pdf.loc[held_out_mask, label] = 1 - labels_pdf[label]
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    reversed_docs_pdf = sample["documents"].to_pandas()[["doc_id", "text"]][::-1]
    reversed_docs_pdf.to_parquet(tmp_path / "documents.parquet")
    query = CLASSIFIERS[label][0]
    assert_same_rows(
        tuples(query(spark, str(tmp_path))), tuples(query(spark, sample_dir))
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_default_to_half_without_valid_labels(spark, label):
    _, train, score, _ = CLASSIFIERS[label]
    docs = documents(spark, EDGE_CASE_ROWS)
    model = train(
        docs, labels(spark, [(9001, None), (None, 1), (9003, 0), (9003, 1), (1, 1)])
    )
    assert tuples(score(docs, model), "score") == [(0.5,)] * len(EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    assert tuples(score(empty_df, train(empty_df, labels(spark, [])))) == []


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_single_class_training_on_edge_cases_predicts_that_class(
    spark, as_if_large, label
):
    _, train, score, _ = CLASSIFIERS[label]
    docs = documents(spark, EDGE_CASE_ROWS)
    model = train(docs, labels(spark, [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS]))
    scores = tuples(score(docs, model), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < value < 0.5 for (value,) in scores
    )


def test_batch_features_match_per_text_features():
    texts = ["", "Go on.\nGo on.\n12 ##", " ", "é", ""]
    batch_features = extract_text_features(pa.array(texts))
    assert batch_features.tolist() == [
        extract_text_features(pa.array([text]))[0].tolist() for text in texts
    ]
    actual = dict(zip(FEATURE_NAMES, batch_features[1]))
    expected = {
        "words": 6,
        "digits": 2 / 19,
        "distinct_words": 4 / 6,
        "finished_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not batch_features[0].any()


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).random((3000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = fit_boosted_trees(
        features[:2000], targets[:2000].astype(int), n_trees=40, depth=3
    )
    assert (
        np.mean((model.probabilities(features[2000:]) > 0.5) == targets[2000:]) > 0.97
    )


def test_block_max_index_neighbours_match_full_scan():
    rng = np.random.default_rng(0)
    vectors = rng.random((3000, 60)) * (
        rng.random((3000, 60)) < np.linspace(0.002, 0.2, 60)
    )
    vectors[1500:] = vectors[:1500]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    doc_indices, terms = np.nonzero(vectors)
    index = BlockMaxIndex(
        terms,
        vectors[doc_indices, terms],
        np.searchsorted(doc_indices, range(3001)),
        60,
    )
    for query in [*vectors[:100], np.eye(60)[0]]:
        query_terms = np.flatnonzero(query)
        cosines = sum(
            (query[term] * vectors[:, term] for term in query_terms), np.zeros(3000)
        )
        expected = [
            i for i in np.argsort(-cosines, kind="stable")[:15] if cosines[i] > 0
        ]
        neighbours, similarities = index.nearest(query_terms, query[query_terms], 15)
        assert (neighbours.tolist(), similarities.tolist()) == (
            expected,
            cosines[expected].tolist(),
        )


def test_detects_insult_at_end_of_long_text_with_evidence(spark):
    random_choice = random.Random(0).choice
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {random_choice(INSULTS) * label}")
        for doc_id, label in label_rows
    ]
    model = train_toxicity_model(
        documents(spark, rows), labels(spark, label_rows), max_postings=100
    )
    assert 0 < len(model.doc_ids) <= 50
    held_out = [
        (1, generate_text("long", 40) * 2000 + " Snarfle!"),
        (2, generate_text("long", 40)),
    ]
    toxic, clean = (
        score_toxicity(documents(spark, held_out), model).orderBy("doc_id").collect()
    )
    assert toxic.score > 0.5 > clean.score
    assert (
        toxic.evidence[0].label == 1 and "snarfle" in rows[toxic.evidence[0].doc_id][1]
    )
