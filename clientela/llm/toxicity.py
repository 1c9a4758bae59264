"""Score toxicity by k-nearest-neighbour voting, returning the labelled neighbours as evidence.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its
topic. Texts are therefore compared on cue terms: words and stems associated with the toxic label.
One catch-all term represents all other words, which distinguishes an isolated cue in a long text
from the same cue in a short one. TF-IDF cosine similarities and neighbour search are exact within
that vocabulary.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm import scanning
from clientela.llm.block_max import BlockMaxIndex
from clientela.llm.boosting import sigmoid
from clientela.llm.corpus import (
    ROW_KEY,
    sample_labelled_texts,
    cache_per_worker,
    materialise,
    texts,
)
from clientela.plans.ordering import top_n_per_group
from clientela.plans.staging import repartition_for_fanout
from clientela.sources.task_files import Batches

MAX_EXAMPLES = 100_000
MAX_POSTINGS = 5_000_000
MAX_CUE_TERMS = 2048
NUM_NEIGHBOURS = 15
STEM_BYTES = 7
SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
# A cue must be at least this many times as frequent in toxic examples, and pass a G-test at p < 0.001.
MIN_CUE_LIFT = 6
CUE_SIGNIFICANCE_THRESHOLD = 10.83
# Added to each neighbour's cosine distance so that an exact match does not dominate the vote.
DISTANCE_FLOOR = 0.1
CALIBRATION_PENALTY = 0.3
TERM_COUNTS_SCHEMA = "terms array<int>, counts array<int>"
EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()}
)


class ToxicityModel(NamedTuple):
    """A k-NN model: sorted cue hashes, indexed examples and calibration coefficients."""

    cues: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def poll(
        self, term_counts: pa.RecordBatch, leave_out: bool = False
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each row's vote features and nearest neighbours.

        The features are an intercept, the weighted toxic vote share, and that share times the top
        cosine similarity. With ``leave_out``, an indexed example is excluded from its own neighbours.
        """
        terms, weights, bounds = _compute_tfidf_vectors(term_counts, self.idf)
        features = np.tile([1.0, 0, 0], (term_counts.num_rows, 1))
        neighbour_indices = [np.empty(0, np.int64)]
        similarities = [np.empty(0)]
        neighbour_counts = np.zeros(term_counts.num_rows, np.int64)
        k = self.neighbours
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            row_slice = slice(bounds[row], bounds[row + 1])
            indices, cosines = self.index.nearest(
                terms[row_slice], weights[row_slice], k + leave_out
            )
            if leave_out:
                is_other_doc = (
                    self.doc_ids[indices] != term_counts["doc_id"][row].as_py()
                )
                indices = indices[is_other_doc][:k]
                cosines = cosines[is_other_doc][:k]
            if len(indices):
                vote_weights = cosines / (1 - cosines + DISTANCE_FLOOR)
                toxic_share = vote_weights @ self.labels[indices] / vote_weights.sum()
                features[row, 1:], neighbour_counts[row] = (
                    toxic_share,
                    toxic_share * cosines[0],
                ), len(indices)
                neighbour_indices.append(indices)
                similarities.append(cosines)
        indices = np.concatenate(neighbour_indices)
        offsets = scanning.lengths_to_bounds(neighbour_counts).astype(np.int32)
        evidence = pa.StructArray.from_arrays(
            [self.doc_ids[indices], self.labels[indices], np.concatenate(similarities)],
            type=EVIDENCE_TYPE,
        )
        return features, pa.ListArray.from_arrays(offsets, evidence)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    max_cues: int = MAX_CUE_TERMS,
    neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Train a k-NN model on documents with ``labels`` (``doc_id``, and ``label`` 1 for toxic or 0).

    Three limits bound the model size: up to ``max_examples`` labelled documents are sampled, up to
    ``max_cues`` cues are selected from them, and they are indexed in random order up to ``max_postings``.
    Document frequencies come from all of ``docs``. Identical texts are deduplicated, and null or
    conflicting labels are ignored. Without any labels, the model scores every text 0.5.
    """
    sample = sample_labelled_texts(docs, labels, max_examples).withColumn(
        "digest", F.sha2("text", 256)
    )
    examples = materialise(
        top_n_per_group(sample, ["digest"], ["doc_id"], 1).select(
            "doc_id", "label", "text"
        )
    )
    n_toxic, n_examples = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    cues = _select_cue_terms(examples, n_toxic, n_examples - n_toxic, max_cues)
    idf = _compute_idf(docs, cues)

    term_counts = examples.mapInArrow(
        partial(_count_terms, cues=cues),
        f"doc_id long, label int, {TERM_COUNTS_SCHEMA}",
    )
    with_cues = materialise(term_counts.filter(F.size("terms") > 0))
    sample_key = F.xxhash64("doc_id")
    candidates = with_cues.select(
        sample_key.alias("turn"), F.size("terms").alias("size"), "label"
    ).toArrow()
    candidates = candidates.sort_by("turn")
    excluded_keys = candidates["turn"].filter(
        np.cumsum(candidates["size"].to_numpy()) > max_postings
    )
    indexed = (
        with_cues.filter(sample_key < excluded_keys[0].as_py())
        if len(excluded_keys)
        else with_cues
    )
    # Sort so that examples with the same cues share blocks, which keeps the block-max bounds tight.
    table = indexed.orderBy("terms", "counts", "doc_id").toArrow()
    index = BlockMaxIndex(*_compute_tfidf_vectors(table, idf), len(idf))
    doc_ids = table["doc_id"].to_numpy()
    example_labels = table["label"].to_numpy()
    model = ToxicityModel(
        cues, idf, index, doc_ids, example_labels, neighbours, np.zeros(3)
    )

    no_cue_counts = n_toxic - candidates["label"].to_numpy().sum(), n_examples - len(
        candidates
    )
    return model._replace(calibration=_calibrate(model, indexed, *no_cue_counts))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``score`` from 0 to 1, based only on its text, with supporting ``evidence``.

    The evidence is each neighbour's ``doc_id``, ``label`` and ``cosine``, nearest first. A text without
    cues, such as a null or empty one, has no evidence and scores the same as examples without cues.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)

    def score_partition(batches: Batches) -> Batches:
        worker_model = get_model()
        for term_counts in _count_terms(batches, worker_model.cues):
            features, evidence = worker_model.poll(term_counts)
            score_columns = {
                "score": sigmoid(features @ worker_model.calibration),
                "evidence": evidence,
            }
            yield pa.record_batch(
                {name: term_counts[name] for name in ROW_KEY} | score_columns
            )

    return texts(docs).mapInArrow(
        score_partition,
        """doc_id bigint, text_key bigint, score double,
        evidence array<struct<doc_id bigint, label int, cosine double>>""",
    )


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and stem hashes, the row index of each, and each text's word count."""
    data, offsets = scanning.to_utf8_buffer(column)
    words = scanning.split(data.lower(), offsets, SEPARATORS)
    row_indices = words.owners()
    is_long = words.ends - words.starts > STEM_BYTES
    stems = words._replace(
        starts=words.starts[is_long], ends=words.starts[is_long] + STEM_BYTES
    )
    hashes = np.concatenate([words.hashes(), ~stems.hashes()]).view(np.int64)
    return (
        hashes,
        np.concatenate([row_indices, row_indices[is_long]]),
        np.diff(words.bounds),
    )


def _select_cue_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        for chunk in scanning.iter_chunks(batches):
            hashes, row_indices, _ = _hash_terms(chunk["text"])
            terms, term_indices = np.unique(hashes, return_inverse=True)
            pairs = scanning.distinct(row_indices * len(terms) + term_indices)
            row_indices, term_indices = np.divmod(pairs, len(terms))
            is_toxic = chunk["label"].to_numpy()[row_indices] == 1
            toxic = np.bincount(term_indices[is_toxic], minlength=len(terms))
            clean = np.bincount(term_indices[~is_toxic], minlength=len(terms))
            yield pa.record_batch({"term": terms, "toxic": toxic, "clean": clean})

    def compute_g_term(
        observed: Column, class_size: int, expected_rate: Column
    ) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (class_size * expected_rate))
        ).otherwise(0)

    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    g_statistic = 2 * sum(
        compute_g_term(count, size, pooled_rate)
        + compute_g_term(size - count, size, 1 - pooled_rate)
        for count, size in ((toxic, n_toxic), (clean, n_clean))
    )
    selected_terms = (
        examples.mapInArrow(
            count_doc_frequencies, "term bigint, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic * n_clean >= MIN_CUE_LIFT * clean * n_toxic)
            & (g_statistic >= CUE_SIGNIFICANCE_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_cues)
    )
    return np.sort(np.array([row.term for row in selected_terms.collect()], np.int64))


def _count_terms(batches: Batches, cues: np.ndarray) -> Batches:
    """Replace ``text`` with its ``terms`` and their ``counts``, both empty if it has no cues."""
    n_terms = len(cues) + 1
    for chunk in scanning.iter_chunks(batches):
        hashes, row_indices, n_words = _hash_terms(chunk["text"])
        term_indices = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
        row_indices = row_indices[term_indices >= 0]
        term_indices = term_indices[term_indices >= 0]
        catch_all_keys = scanning.distinct(row_indices) * n_terms + len(cues)
        keys = np.append(row_indices * n_terms + term_indices, catch_all_keys)
        keys, counts = np.unique(keys, return_counts=True)
        row_indices, terms = np.divmod(keys, n_terms)
        counts = np.where(terms == len(cues), n_words[row_indices], counts)
        bounds = np.searchsorted(row_indices, np.arange(chunk.num_rows + 1)).astype(
            np.int32
        )
        term_counts = chunk.drop_columns("text")
        for name, values in (("terms", terms), ("counts", counts)):
            list_column = pa.ListArray.from_arrays(bounds, values.astype(np.int32))
            term_counts = term_counts.append_column(name, list_column)
        yield term_counts


def _compute_idf(docs: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed IDF, counting the final catch-all term in every document."""
    rows = texts(docs).select("doc_id", "text")
    term_counts = rows.mapInArrow(
        partial(_count_terms, cues=cues), f"doc_id bigint, {TERM_COUNTS_SCHEMA}"
    )
    terms = term_counts.select(
        F.explode(F.array_union("terms", F.lit([len(cues)]))).alias("term")
    )
    doc_frequencies = np.zeros(len(cues) + 1)
    for term, count in terms.groupBy("term").count().collect():
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))


def _compute_tfidf_vectors(
    term_counts: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised TF-IDF vectors in CSR layout: terms, weights and row offsets."""
    terms, counts = (
        pc.list_flatten(term_counts[name]).to_numpy() for name in ("terms", "counts")
    )
    sizes = pc.list_value_length(term_counts["terms"]).to_numpy()
    weights = (1 + np.log(counts)) * idf[terms]
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    norms = np.sqrt(np.bincount(row_indices, weights**2))
    return terms, weights / norms[row_indices], scanning.lengths_to_bounds(sizes)


def _calibrate(
    model: ToxicityModel, indexed: DataFrame, n_no_cue_toxic: int, n_no_cue: int
) -> np.ndarray:
    """Fit Platt scaling: a logistic regression of example labels on leave-one-out vote features.

    Uses the ``indexed`` examples plus ``n_no_cue`` without cues, ``n_no_cue_toxic`` of them toxic.
    """
    get_model = cache_per_worker(indexed.sparkSession, lambda: model)

    def compute_features(batches: Batches) -> Batches:
        for batch in batches:
            _, toxic_share, strength = get_model().poll(batch, leave_out=True)[0].T
            yield pa.record_batch(
                {"label": batch["label"], "share": toxic_share, "strength": strength}
            )

    features_df = repartition_for_fanout(indexed, "doc_id").mapInArrow(
        compute_features, "label int, share double, strength double"
    )
    rows = np.array(sorted(features_df.collect()), float).reshape(-1, 3)
    positives = np.append(rows[:, 0], n_no_cue_toxic)
    trials = np.append(np.ones(len(rows)), n_no_cue)
    features = np.column_stack([np.ones(len(trials)), np.vstack([rows[:, 1:], [0, 0]])])
    coefficients = np.zeros(3)
    for _ in range(50):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (positives - trials * predicted)
            - CALIBRATION_PENALTY * coefficients
        )
        hessian = (features.T * trials * predicted * (1 - predicted)) @ features
        coefficients += np.linalg.solve(
            hessian + CALIBRATION_PENALTY * np.eye(3), gradient
        )
    return coefficients
