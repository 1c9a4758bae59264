"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All
posting lists are split into segments at the same vector block boundaries, and each segment stores
its maximum weight. This gives an upper bound on the cosine similarity between a query and any
vector in a block. Blocks are scored in descending order of upper bound until no remaining block
can contribute to the top k.
"""

import numpy as np

from clientela.llm.scanning import lengths_to_bounds, concat_ranges

BLOCK_SIZE = 128
# Prevents rounding error in the upper bounds from pruning a vector tied with the k-th neighbour.
SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An inverted index over sparse vectors in CSR layout. ``weights`` must be positive."""

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_terms: int
    ):
        vector_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self._n_blocks = -(-(len(offsets) - 1) // BLOCK_SIZE)
        segment_ids = terms.astype(np.int64) * self._n_blocks + vector_ids // BLOCK_SIZE
        order = np.argsort(segment_ids, kind="stable")
        self._places = (vector_ids % BLOCK_SIZE).astype(np.uint8)[order]
        self._weights = weights[order]
        self._starts = lengths_to_bounds(
            np.bincount(segment_ids, minlength=n_terms * self._n_blocks)
        )
        self._highest = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._highest.ravel(), segment_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and cosine similarities of the top ``k`` vectors with a query term.

        Results are sorted by descending similarity, with ties broken by the lower index.
        """
        upper_bounds = weights @ self._highest[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            scores = self._cosines(terms, weights, blocks)
            threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
            hits = np.flatnonzero((scores >= threshold) & (scores > 0))
            top_ids = np.append(
                top_ids, blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
            )
            top_scores = np.append(top_scores, scores[hits])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] >= top_scores[-1] - SCORE_TOLERANCE
                ]
        return top_ids, top_scores

    def _cosines(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        segment_ids = (
            terms.astype(np.int64)[:, None] * self._n_blocks + blocks
        ).ravel()
        counts = self._starts[segment_ids + 1] - self._starts[segment_ids]
        postings = concat_ranges(self._starts[segment_ids], counts)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(segment_ids)), counts), len(blocks)
        )
        products = weights[term_idx] * self._weights[postings]
        return np.bincount(
            block_idx * BLOCK_SIZE + self._places[postings],
            products,
            len(blocks) * BLOCK_SIZE,
        )
