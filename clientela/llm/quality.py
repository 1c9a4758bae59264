"""Classify text quality with gradient-boosted trees over document-level features.

The features need no word lists, so they work for any language with space-delimited words.
"""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clientela.llm import scanning
from clientela.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from clientela.llm.corpus import (
    ROW_KEY,
    sample_labelled_texts,
    materialise,
    texts,
    exclude_docs,
)
from clientela.sources.task_files import Batches

MAX_TRAINING_ROWS = 100_000
SENTENCE_ENDS = b".?!"
PROSE_PUNCTUATION = b".,;:'\"()-"
BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "prose_marks": PROSE_PUNCTUATION,
    "symbols": punctuation.encode().translate(None, PROSE_PUNCTUATION),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "letters",
    "words",
    "word_length",
    "short_words",
    "long_words",
    "sentence_ends",
    "distinct_words",
    "top_word",
    "distinct_word_pairs",
    "top_word_pair",
    "line_words",
    "finished_lines",
    "distinct_lines",
    "top_line",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 80,
    depth: int = 4,
) -> GradientBoostedTrees:
    """Train a classifier on ``docs`` and ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad).

    Uses at most ``max_training_rows`` labelled documents. Features are computed on the executors,
    so no text is collected to the driver. Null and conflicting labels are ignored, and duplicate
    documents count once. Without any labels, the model scores everything 0.5.
    """

    def featurize(batches: Batches) -> Batches:
        for chunk in scanning.iter_chunks(batches):
            columns = dict(zip(FEATURE_NAMES, extract_text_features(chunk["text"]).T))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "label": chunk["label"], **columns}
            )

    schema = ", ".join(
        ["doc_id bigint, label int", *(f"{name} double" for name in FEATURE_NAMES)]
    )
    features = sample_labelled_texts(docs, labels, max_training_rows).mapInArrow(
        featurize, schema
    )
    examples = materialise(features).toArrow().sort_by("doc_id")
    feature_matrix = np.column_stack(
        [examples[name].to_numpy() for name in FEATURE_NAMES]
    )
    return fit_boosted_trees(
        feature_matrix, examples["label"].to_numpy(), n_trees, depth
    )


def score_quality(docs: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each row's text, treating null text as empty."""

    def score_batches(batches: Batches) -> Batches:
        for chunk in scanning.iter_chunks(batches):
            scores = model.probabilities(extract_text_features(chunk["text"]))
            yield chunk.select(list(ROW_KEY)).append_column("score", pa.array(scores))

    return texts(docs).mapInArrow(
        score_batches, "doc_id bigint, text_key bigint, score double"
    )


def drop_low_quality(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that score below ``threshold``."""
    scores = score_quality(docs, model)
    return exclude_docs(docs, scores.filter(scores["score"] < threshold))


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return a row of ``FEATURE_NAMES`` values per text. Most are ratios; all are 0 for empty text."""
    data, offsets = scanning.to_utf8_buffer(column)
    words = scanning.split(data, offsets)
    lines = scanning.split(data, offsets, b"\r\n")
    is_sentence_end = scanning.byte_mask(data, SENTENCE_ENDS)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    doc_indices = words.owners()
    is_bigram = doc_indices[1:] == doc_indices[:-1]

    features = {
        name: _segment_means(scanning.byte_mask(data, byte_values), offsets)
        for name, byte_values in BYTE_CLASSES.items()
    }
    features["letters"] = (
        features["lower_case"] + features["upper_case"] + features["beyond_ascii"]
    )
    features["words"] = np.diff(words.bounds)
    features["word_length"] = _segment_means(word_lengths, words.bounds)
    features["short_words"] = _segment_means(word_lengths <= 3, words.bounds)
    features["long_words"] = _segment_means(word_lengths > 20, words.bounds)
    features["sentence_ends"] = _segment_means(
        is_sentence_end[words.ends - 1], words.bounds
    )
    features["line_words"] = features["words"] / np.maximum(np.diff(lines.bounds), 1)
    features["finished_lines"] = _segment_means(
        is_sentence_end[lines.ends - 1], lines.bounds
    )
    for unit, unit_hashes, unit_doc_indices in (
        ("word", hashes, doc_indices),
        (
            "word_pair",
            scanning.rolling_hash(hashes, 2)[is_bigram],
            doc_indices[1:][is_bigram],
        ),
        ("line", lines.hashes(), lines.owners()),
    ):
        diversity_ratios = _compute_diversity_ratios(
            unit_hashes, unit_doc_indices, len(column)
        )
        features[f"distinct_{unit}s"], features[f"top_{unit}"] = diversity_ratios
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _segment_means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    counts = np.diff(bounds)
    means = np.zeros(len(counts))
    is_nonempty = counts > 0
    means[is_nonempty] = (
        np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=np.int32)
        / counts[is_nonempty]
    )
    return means


def _compute_diversity_ratios(
    hashes: np.ndarray, doc_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash ratio and the fraction that repeat its most frequent hash."""
    keys = np.sort(doc_indices << 40 | (hashes >> 24).view(np.int64))
    run_bounds = scanning.run_bounds(keys)
    run_doc_indices = keys[run_bounds[:-1]] >> 40
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_doc_indices, np.diff(run_bounds) - 1)
    totals = np.maximum(np.bincount(doc_indices, minlength=n_texts), 1)
    return (
        np.bincount(run_doc_indices, minlength=n_texts) / totals,
        max_repeats / totals,
    )
