"""Executor-side computation of shingle sets, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities Using Odd
Sketches", 2014) flips one bit per MinHash value. Shared values cancel in the XOR of two sketches,
so the Hamming distance estimates how many values differ. It is most accurate for similar sets.
"""

from itertools import pairwise
from math import exp, sqrt

import numpy as np
import pyarrow as pa

from clientela.llm import scanning

NUM_PERMUTATIONS = 240
SKETCH_BITS = 1024
# Maximum probability that a pair exactly at the threshold shares no band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Prune a pair only if its sketch estimate is this many standard deviations below the threshold.
SKETCH_MARGIN = 5.5
SHINGLE_BATCH_SIZE = 512
SEEDS = scanning.mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1
MULTIPLIERS = SEEDS.astype(np.uint32)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes per text (one if under ``width`` words)."""
    data, offsets = scanning.to_utf8_buffer(texts)
    words = scanning.split(data.lower(), offsets)
    hashes = words.hashes()
    shingles = scanning.rolling_hash(hashes, width)
    return [
        (
            scanning.distinct(shingles[start : end - width + 1])
            if end - start >= width
            else scanning.rolling_hash(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute a MinHash signature of ``NUM_PERMUTATIONS`` values for each shingle set."""
    min_hashes = np.full((len(shingle_sets), NUM_PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for row, shingles in zip(min_hashes, shingle_sets):
        column = (shingles.astype(np.uint32) | 1)[:, None]
        for start in range(0, len(column), SHINGLE_BATCH_SIZE):
            permuted = column[start : start + SHINGLE_BATCH_SIZE] * MULTIPLIERS
            np.minimum(row, permuted.min(axis=0), out=row)
    return scanning.mix64(min_hashes * SEEDS)


def choose_band_width(threshold: float) -> int:
    """Return the largest band width that meets ``MAX_FALSE_NEGATIVE_RATE`` at ``threshold``."""
    widths = range(1, NUM_PERMUTATIONS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_PERMUTATIONS // w) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def bands(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return each signature's LSH bucket keys, one per band of ``width`` values."""
    n_bands = NUM_PERMUTATIONS // width
    return (
        signatures[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compute a packed odd sketch per signature; each bit is the parity of its hit count."""
    bits = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    flips = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(signatures))
    return np.packbits(flips.astype(np.uint8) & 1).reshape(len(signatures), -1)


def sketch_distance_limit(threshold: float) -> float:
    """Return the largest sketch Hamming distance at which a pair may plausibly meet ``threshold``."""
    min_similarity = threshold - SKETCH_MARGIN * sqrt(
        threshold * (1 - threshold) / NUM_PERMUTATIONS
    )
    return (
        SKETCH_BITS
        / 2
        * (1 - exp(-4 * NUM_PERMUTATIONS * (1 - min_similarity) / SKETCH_BITS))
    )
